"""Named queries ``f(spark, data_dir) -> DataFrame`` and whole jobs, with DuckDB reference
SQL files for the queries plain SQL can state exactly."""
