"""Incremental load jobs that keep warehouse tables up to date."""
