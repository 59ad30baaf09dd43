"""Structured Streaming jobs that incrementally update tables as files arrive.

No job sets a watermark. Late trips are always counted, so results do not depend on micro-batch
boundaries. Use Spark's RocksDB state store for large streams.
"""
