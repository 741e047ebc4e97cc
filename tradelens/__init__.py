"""tradelens: Spark-native analytics over international trade transactions.

The library reads landed transaction lines (semicolon or comma layout) and
typed trade records, applies explicit row-admission rules, and produces
counts, averages, extremes, rankings, quality reports and incremental or
streaming versions of the same reports.  Every operator is a DataFrame
transform or a Column expression, so the same code runs on a laptop and on
a cluster.
"""

__version__ = "0.1.0"
