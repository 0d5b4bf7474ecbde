"""Writers for Parquet and CSV tables, workbooks, weight files and stored state."""
