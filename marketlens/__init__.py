"""marketlens: marketplace metrics on Spark.

Raw marketplace extracts (orders, items, payments, reviews, buyer accounts,
products, sellers, ZIP coordinates, category translations and a marketing-spend
seed) are staged, rolled up per order and turned into fact and dimension
tables, scorecards, RFM segments, acquisition-cost cohorts and feature tables.

Every transformation is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans it and the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
