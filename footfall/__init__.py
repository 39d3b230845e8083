"""footfall: store-traffic region reports on Apache Spark.

Reads comma-separated store records (``store_id,region,visitors,...``),
validates every line and accounts for each rejected one, computes total
visitors, record count and average visitors per region, and writes the
result as one plain-text output per route so each can be read alone.
"""

__version__ = "0.1.0"
