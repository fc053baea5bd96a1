"""Structured Streaming jobs over feed files as they are delivered.

Every job reads a folder of delivered files with Spark's file stream source,
keeps its progress in a checkpoint folder, and writes to a sink that a
restarted run can resume without losing or doubling rows: Spark's file sink,
or a batch log whose batches are replaced idempotently (``plans.logtable``).
Jobs run with an ``availableNow`` trigger: they process everything delivered
so far, in bounded micro-batches, and stop; scheduling them again picks up
where they left off.
"""
