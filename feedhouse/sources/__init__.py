"""Sources and sinks: paginated REST endpoints, Parquet datasets, SQL text and JDBC databases."""
