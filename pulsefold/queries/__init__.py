"""Built-in queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Every domain has a `results` module with its end-to-end queries. Most also have a `steps` module,
which exposes individual job stages for debugging unexpected results.

Queries that write output take an `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. A `.sql` file next to a query holds the equivalent DuckDB query, and the
tests compare the two results.
"""
