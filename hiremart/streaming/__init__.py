"""Streaming queries that update tables incrementally.

Files can be loaded weeks after they were scraped, and none may be dropped, so no stream uses a watermark. State is
kept in RocksDB or in the tables themselves, never on the heap. Every function that starts a stream takes `every`:
a trigger interval such as '1 minute' to keep running, or None to process the available data and stop.
"""
