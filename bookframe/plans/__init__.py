"""Table-level jobs: each reads the capture tables below a folder, runs the
operators and returns (and, where the job stores results, writes) a DataFrame.
Every job takes ``(spark, root)`` plus keyword parameters."""
