"""Point-of-sale lakehouse jobs on PySpark.

Hourly POS files are ingested as-is into a raw (bronze) table, cleaned and deduplicated to one row
per event (silver), and used to build marts, forecasts, loyalty scores and store segments.
"""

__version__ = "0.1.0"
