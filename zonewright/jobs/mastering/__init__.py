"""Entity resolution jobs that match and merge related records."""
