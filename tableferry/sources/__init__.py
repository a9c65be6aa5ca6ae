"""Read tables, catalogs, delivered files and query results into DataFrames."""
