"""File-arrival streaming loads and live fraud alerts."""
