"""countersign: delivery auditing for message pipelines on Apache Spark.

The library reads monitoring reports (one row per "this client produced or
consumed N records on this topic"), discovers the clients behind them, lets
named monitors mark clients as sources and sinks, rewrites their reports onto
one cluster and topic name, and compares expected with actual counts per topic
and time window.  Every operator is a DataFrame transformation, so the same
code runs on a laptop and on a cluster, in batch and (where noted) in
Structured Streaming.

Layout:
  functions/  column expressions shared by the operators
  sources/    table and topic readers, the binary report codec, writers
  operators/  DataFrame -> DataFrame operators
  plans/      runnable jobs over a folder of tables, one per report
  streaming/  Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
