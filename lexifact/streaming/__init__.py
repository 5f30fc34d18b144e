"""Structured Streaming versions of the incremental jobs.

Each job reads its table as a file stream, keeps its running state in Spark's fault-tolerant state
store (checkpointed under the job folder), and publishes results through ``foreachBatch`` into a
change log whose per-batch folders are overwritten on replay, so a restart neither loses nor
double-applies a micro-batch.
"""
