"""Entry points for running each job and report against a directory of exported topics.

Each query takes `(spark, data_dir)`, where `data_dir` contains one `<name>.parquet` per topic or
table. Jobs run end to end, with checkpoints and targets in shared scratch space, and the query
returns the job's output. `sql/` defines the expected results in plain SQL.
"""
