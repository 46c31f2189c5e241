"""holdfast: weekly contact-centre report ingestion on Spark.

Landed report envelopes (JSON documents carrying a base64 CSV export) are
decoded, parsed, validated and cleaned into a fixed eight-column hold-time
table with built-in Spark expressions, so that every step runs on executors
inside whole-stage code generation.  Poll and job logs of the reporting API
are analysed with ordinary joins, aggregates and windows.
"""

__all__ = ["schemas"]
