"""Structured Streaming jobs that keep rollups, change logs and the logbook current.

Every job reads messages with ``readStream`` and writes each micro-batch
through ``foreachBatch`` into a folder partitioned by batch id, overwriting
that batch's partition on replay; with the query checkpoint this makes every
job restartable without loss or duplicates. Readers resolve the per-batch
outputs (latest, or greatest, row per key).
"""
