"""starloom: dimensional ETL on Spark DataFrames.

Turns raw listening logs, song catalogues and traveller arrival records into
cleaned tables, star schemas, keyed query tables and data-quality reports.
Every step is a DataFrame transformation that Spark plans, partitions and
shuffles; nothing is pulled through the driver.
"""

__version__ = "0.1.0"
