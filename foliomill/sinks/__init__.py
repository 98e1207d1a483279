"""Writers for partitioned Parquet datasets, catalog tables and query results."""
