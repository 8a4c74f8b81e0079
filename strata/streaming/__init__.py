"""Restartable Structured Streaming versions of the jobs.

Each job reads a folder of Parquet files as a stream (new files are new
input), keeps its running aggregates in Spark's checkpointed state store and
writes the rows each micro-batch changed to an idempotent batch log
(``strata.streaming.sink``). Stopping and restarting with the same state
folder neither loses nor repeats a file: the checkpoint records which files
were taken, and a replayed micro-batch overwrites its own log entry.

``run_*`` functions process everything available and stop; ``*_result``
functions read the current totals back as a batch DataFrame.
"""
