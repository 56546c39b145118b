"""Named queries over raw tables and the replay-safe daily jobs."""
