"""Structured Streaming jobs over the trip feed.

Trips arrive as Parquet files in a folder; each job reads them as a stream
with the declared trip schema, keeps running aggregates in Spark's state
store, and writes to an exactly-once sink under a checkpoint location, so a
job stopped at any point resumes where its last committed batch ended.
"""
