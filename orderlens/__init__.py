"""orderlens: sales-order preparation and analysis on Spark DataFrames.

The library reads order lines (as a typed table, or as raw CSV/ZIP extracts landed
as binary files), cleans them (null markers, header names, dates, exact decimal
pricing), loads them idempotently into tables, and answers business questions
about products, regions, months, weekdays, shipping modes and customers.

Every operator takes and returns a ``pyspark.sql.DataFrame`` and is planned by
Catalyst; the only Python running on executors is the CSV/ZIP cell parser.
"""

__version__ = "0.1.0"

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
