"""Table schemas, typed readers and snapshot storage."""
