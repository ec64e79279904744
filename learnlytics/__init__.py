"""Learning analytics for branching-dialogue training logs, built on Spark.

The package reads the raw logs of a training product (attempts, skill
scores, dialogue decisions, practice sessions, surveys and scenario
documents) from a Parquet lake and computes learner metrics as lazy
DataFrames:

* ``sources``   -- reading, ingesting, slicing, profiling and exporting lake tables
* ``functions`` -- column expressions shared by the operators (flags, labels, text, calendar)
* ``operators`` -- the metrics, each a function from tables and a report scope to a DataFrame
* ``plans``     -- ready-made jobs taking ``(spark, lake_dir)`` with the default scope
* ``streaming`` -- Structured Streaming jobs over landed log files
"""

from learnlytics.scope import Scope

__all__ = ["Scope"]
