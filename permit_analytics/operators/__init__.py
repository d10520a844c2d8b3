"""Table-in, table-out operators. Each takes and returns DataFrames and leaves the physical plan to Catalyst."""
