"""Reusable operators: period aggregates, gaps, runs and statuses; title-wide streaks;
ordered windows over groups too large for one task; column contracts."""
