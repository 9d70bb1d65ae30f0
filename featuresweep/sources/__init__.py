"""Sources: typed Parquet tables, and headerless CSV files whose schema comes from a descriptor."""
