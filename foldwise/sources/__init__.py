"""Reading and writing: Parquet tables, CSV files, published results and saved stages."""
