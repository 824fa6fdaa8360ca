"""Reading the ERP exports: Parquet tables, raw CSV files, schema inference and loads."""
