"""courtline: basketball box-score analytics as Spark DataFrame jobs.

The package loads game, team and player box scores, builds lagged, rolling,
ranking and opponent features, fits and applies regressions of fantasy
points, computes teammate and team correlations, and picks salary-capped
lineups for many slates and what-if scenarios at once.

Layout:
  sources/    typed readers, landed-response ingestion, writers
  functions/  column expressions (minutes parsing, fantasy points, ...)
  operators/  DataFrame -> DataFrame building blocks
  models/     Spark ML estimators and evaluation
  plans/      the runnable jobs, each a function of (spark, root)
  streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
