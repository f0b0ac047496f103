"""Domain operators: functions from DataFrames to DataFrames, one module per domain."""
