"""strata: DataFrame jobs for usage statistics, text, graphs, trends, sketches and search.

Every public function takes and returns Spark DataFrames (or column
expressions) and stays lazy; nothing but parameters and size-checked
small sides reaches the Spark driver.

Sub-packages:

* ``strata.functions`` -- column expressions and Arrow kernels
  (tokens, MurmurHash3, sketch ranks, Julian days, vector maths).
* ``strata.sources`` -- readers and writers for the text formats the
  jobs consume (CSV, text trees, adjacency lines, vector lines).
* ``strata.operators`` -- the jobs themselves, one module per workload.
* ``strata.plans`` -- named queries over a folder of Parquet tables,
  each a function of ``(spark, tables_dir)``.
* ``strata.streaming`` -- the same jobs as restartable Structured
  Streaming queries.
"""

__version__ = "0.1.0"
