"""I/O for CSV extracts, Parquet tables, the warehouse and scratch folders."""
