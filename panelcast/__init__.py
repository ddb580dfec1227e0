"""panelcast: retail panel feature engineering and demand forecasting on Spark.

Operators are plain functions from DataFrames to a DataFrame, so they compose
with ``DataFrame.transform`` and leave physical planning to Catalyst.
"""

__version__ = "0.1.0"
