"""salesmart: a Spark-native sales analytics library.

It lands a retailer's raw sales, customer and product feeds with lineage, cleans and
deduplicates them, keeps a star schema with stable surrogate keys and type 2 customer
history, merges daily loads incrementally, and answers business questions on top:
views, measures, period-to-date and growth figures, rankings, targets and report
datasets. Every step is a function from DataFrames to DataFrames, planned by Catalyst.
"""

__version__ = "0.1.0"
