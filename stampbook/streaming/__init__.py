"""Structured Streaming jobs that incrementally update tables as files arrive in the warehouse.

Each job takes `(spark, data_dir)`, a `target` for its tables and checkpoints, and `FeedOptions`.
It processes the available data and returns its table. Rerunning it with the same target resumes
from the checkpoint. Results never depend on arrival order or batch size: rows can arrive weeks
late, so no job uses a watermark that would drop them.
"""
