"""Table-level operators: DataFrames in, a DataFrame out, no rows through the driver."""
