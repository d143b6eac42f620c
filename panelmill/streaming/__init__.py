"""Structured Streaming jobs that incrementally update tables as files arrive.

After a restart, Spark replays the unfinished micro-batch from the checkpoint with the same rows and batch ID, so every
job here writes its batches idempotently. A stream's tables are tied to its checkpoint: no other stream may share
their folders, and reprocessing from scratch requires new folders for both.
"""
