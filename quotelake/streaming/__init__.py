"""Structured Streaming jobs: landing responses and loading dimensions as data arrives.

Every job checkpoints its progress and writes idempotently per micro-batch
(partitions or snapshots named by batch id), so a stop and restart neither
loses nor duplicates data, and a replayed batch changes nothing.
"""
