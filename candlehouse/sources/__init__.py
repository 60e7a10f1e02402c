"""Sources and sinks: response feeds, Parquet tables, the staging and warehouse stores, and relational databases."""
