"""Whole jobs: bronze loads, catalog refreshes, silver builds and backfills, the hourly run."""
