"""Forecasting models: the previous-month baseline and pyspark.ml regressors."""
