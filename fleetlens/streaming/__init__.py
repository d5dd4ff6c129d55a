"""Structured Streaming jobs over envelope streams.

Every job takes its source stream, a checkpoint folder and output folders explicitly; outputs are
written so that a restart from the checkpoint neither loses nor repeats rows: file sinks commit
through their own log, and `foreachBatch` writers replace the partition of their batch id.
"""
