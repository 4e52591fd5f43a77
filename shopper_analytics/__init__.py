"""Shopper-behaviour analytics on Spark.

Ranks popular items and sellers, splits buyers by gender and age, profiles
log quality, builds shopper-merchant features and trains repeat-buyer
classifiers over an e-commerce action log, all as DataFrame and
``pyspark.ml`` jobs.
"""

__version__ = "0.1.0"
