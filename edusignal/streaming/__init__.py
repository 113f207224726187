"""Structured Streaming versions of the Silver and rollup jobs.

Raw rows arrive as files in a landing folder; each job reads them with the file
source, keeps its progress in a checkpoint folder and writes through an
exactly-once sink, so it can be stopped and restarted at any point without losing
or repeating rows. ``availableNow`` runs make the same jobs usable as incremental
batch refreshes.
"""
