"""Structured Streaming versions of the jobs.

Queries use keyed state, so a micro-batch touches only the keys it contains. Rows may arrive weeks
late and none may be dropped, so state is never evicted by a watermark. It is stored on disk, in
RocksDB. Every micro-batch is idempotent and can be safely replayed.
"""
