"""tabforge: tabular regression data preparation and model evaluation on Spark.

The library loads and profiles tables, derives row-wise features, applies
user batch functions, cleans data with fitted, reusable steps (sparse column
removal, deduplication, imputation, outlier capping, label encoding and
scaling), cross-validates least squares, a decision tree and a random forest,
scores new rows with the best model and reports metrics and diagnostics as
DataFrames. Everything runs as Spark DataFrame / MLlib jobs; only statistics
and fitted models reach the driver.
"""

__version__ = "0.1.0"
