"""Marketplace analytics on Spark.

Raw marketplace exports (orders, lines, payments, reviews, customers, products,
sellers, geolocation) are cleaned into a silver layer, modelled as a gold star
schema and summarised by reports and data-quality checks, all as DataFrame
functions.
"""

__version__ = "0.1.0"
