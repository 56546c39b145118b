"""Landing-folder checks and the feed file readers."""
