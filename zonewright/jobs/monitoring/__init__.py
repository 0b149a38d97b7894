"""Data quality checks and profiling jobs for monitoring loads."""
