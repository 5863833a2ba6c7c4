"""Structured Streaming jobs over the request log.

Both jobs read a folder of Parquet files as a stream (files are picked up in
arrival order) and write with ``foreachBatch``.  Every micro-batch writes its
results into a folder named after its batch id, replacing that folder when
Spark replays the batch after a failure; with the checkpoint holding the
stream's progress, a restart neither loses nor doubles any row.
"""
