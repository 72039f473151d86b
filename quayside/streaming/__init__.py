"""Micro-batch jobs on Structured Streaming.

Every sink is written through ``foreachBatch`` under the micro-batch id with
dynamic partition overwrite, so a batch redone after a failure (written but
not yet committed to the checkpoint) replaces its own rows instead of adding
them again. Each output is tied to its checkpoint: batch ids restart with a
new checkpoint.
"""
