"""Model preparation, fitting and evaluation on Spark: encoders, folds, regressions, metrics."""
