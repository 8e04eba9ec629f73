"""Clickstream analytics for online shops, built on Spark.

Raw page events are decoded, enriched and loaded into a star schema, in streaming or
batch mode. Reports, audits and visitor analytics run on the events or on the warehouse.
"""

__version__ = "0.1.0"
