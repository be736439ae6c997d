"""Regional sales and supply planning on Spark DataFrames.

The package cleans customer, order and bill-of-material extracts, places
customers on the map through a gazetteer, groups them into geographic
markets with k-means, measures those markets, and forecasts yearly product
sales and material demand per series.

Sub-packages:

- ``sources``: declared schemas, extract loading, table and CSV writers.
- ``functions``: column expressions (number grammar, place splitting, dates).
- ``operators``: the DataFrame transformations of each job.
- ``forecasting``: drift baseline and automatic ARIMA fitted per series.
- ``streaming``: Structured Streaming versions of the change-log jobs.
- ``plans``: ready-to-run jobs taking ``(spark, source_dir)``, and the two
  workflow entry points.
"""

__version__ = "0.1.0"
