"""Structured Streaming jobs that incrementally update output tables as records arrive.

Records can arrive months late and none may be dropped, so there is no watermark and state never
expires. Spark's RocksDB state store identifies new records, so the cost of a batch is proportional
to its size. Output tables are read only for keys whose earliest record is superseded by a late
arrival. Results depend only on the set of records seen, not on how they are batched.
"""
