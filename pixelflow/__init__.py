"""pixelflow: audience analytics on Spark.

Tracking, ad-event, ID-sync and bidder logs become typed DataFrames; segment membership,
user profiles, partner match tables, test/control experiment reports and data-quality alerts
are built from them as declarative DataFrame jobs, with Structured Streaming versions of the
incremental ones.

Layout:
    functions  column expressions shared by every job (ID codecs, log-field cleaning)
    sources    table readers, log layouts, the partitioned hit lake
    operators  DataFrame -> DataFrame building blocks, one module per subject
    plans      end-to-end jobs taking (spark, root) that read the log tables under root
    streaming  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
