"""Reading input tables and landing folders; the Parquet stores."""
