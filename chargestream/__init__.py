"""Charge-event analytics on Spark.

Reads game/app event messages (from a Kafka topic or from files holding the
topic's records), validates and routes them, keeps daily charge totals per
user in a keyed table, maintains the activity and registration stores, and
builds the charge x activity x registration wide report.  Everything is
expressed as DataFrame / Spark SQL / Structured Streaming plans; no Python
UDF runs on the hot path.
"""

__version__ = "0.1.0"
