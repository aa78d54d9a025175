"""Data quality checks: pre-migration profiling and audits, and post-migration reconciliation."""
