"""tabwright: table-to-answer analytics on Spark DataFrames, Spark SQL and MLlib.

Subpackages:

* ``sources``   -- reading delivered files (CSV, TSV, JSON lines, Parquet) and writing archives.
* ``functions`` -- column expressions: lenient number and date parsing, text tokens, hashes.
* ``operators`` -- DataFrame-to-DataFrame building blocks: latest row per key, profiles,
  exact percentiles, fuzzy dictionary match, keyed splits.
* ``learning``  -- MLlib preparation stages, model registry and leaderboards, evaluators,
  clustering, topic models, pattern mining and the experiment run log.
* ``plans``     -- the named jobs, one module per data domain; each job takes
  ``(spark, base_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs with checkpointed, replay-safe sinks.
"""

__version__ = "0.1.0"
