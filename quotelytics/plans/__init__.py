"""Named queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it a new
directory under ``spark.checkpoint.dir`` and return the output written there. Queries with exact
results have reference SQL implementations alongside them, and the tests compare the two.
"""
