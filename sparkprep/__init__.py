"""sparkprep: settings-driven preparation of tabular data for machine learning, on Spark.

Profiles a table, expands JSON, date, vector and text columns, fills missing values,
encodes categories, bins, trims outliers, scales, splits and rebalances, then trains
Spark ML models on each prepared variant and ranks them. Every operator is a DataFrame
job: statistics are computed in distributed aggregates and only small fitted values
reach the driver.
"""

__version__ = "0.1.0"
