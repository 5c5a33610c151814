"""Column expressions over book snapshots and capture frames."""
