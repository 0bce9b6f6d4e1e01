"""Classifiers and regressors implemented as `pyspark.ml` estimators over named feature columns."""
