"""Business reporting jobs: record history, funnel reports and predictions."""
