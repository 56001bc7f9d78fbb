"""logtide: change-data-capture analytics as Spark DataFrame jobs.

Decodes database change logs (wal2json JSON messages, log-connector Kafka
envelopes, binary logical-replication frames and reaction webhook bodies)
into observations and typed row changes, replays changes into table
snapshots, evaluates standing queries and reports latency, throughput and
monitoring series. Every operator takes and returns DataFrames, so the same
code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
