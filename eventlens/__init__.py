"""eventlens: e-commerce event analytics on Spark.

Raw shop events arrive as JSON messages on five topics. eventlens validates
and parses them, keeps a duplicate-free event log, maintains 1-minute rollups
of revenue, device activity and event types (batch or Structured Streaming),
and answers the reporting, retention and alerting questions asked of those
tables. Everything is expressed with DataFrame operations so that Catalyst
plans it and the work spreads over the cluster.

Layout:
  sources/    reading and writing tables, raw records, Kafka, JDBC, generator
  functions/  column expressions shared by many jobs (money, time, routing)
  operators/  DataFrame -> DataFrame building blocks (parse, rollups, scans)
  plans/      the jobs: each takes (spark, root, **params) and returns a DataFrame
  streaming/  Structured Streaming ingest into the stored tables
"""

__version__ = "0.1.0"
