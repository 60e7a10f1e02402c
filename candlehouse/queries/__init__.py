"""Jobs and reports, each exposed as a function that takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` holds the input tables, either as `<table>.parquet` exports or as a store. It is read-only: jobs
that write use copies in a new folder under `spark.checkpoint.dir`, so these functions also serve as dry runs.
The `sql` folder contains equivalent DuckDB queries, used to verify the results independently.
"""
