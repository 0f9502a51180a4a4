"""Structured Streaming jobs: line ingestion, request scoring, keyed upserts and daily counts.

Each job reads a folder of landing files and keeps its progress in a
checkpoint folder.  Appending jobs use Spark's file sink, which commits every
micro-batch in the table's metadata log (exactly once across restarts).
Request jobs append only requests that their table does not hold yet.
Updating jobs record the rows each batch emits and read back the newest row
per key, so a batch repeated after a restart changes nothing.
"""
