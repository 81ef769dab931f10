"""Streaming jobs that never drop late-arriving quotes and can be safely stopped at any time.

A watermark would bound streaming state by dropping late quotes, and without one the state store
would have to retain every quote ID indefinitely. State is kept in day-partitioned tables instead.
Each micro-batch reads and rewrites only the affected partitions, and every step is idempotent: if
Spark replays a micro-batch after a restart, the result is the same as if it had run exactly once.
"""
