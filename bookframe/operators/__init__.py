"""Lazy DataFrame operators.  Each takes and returns DataFrames and never
collects fact rows to the driver."""
