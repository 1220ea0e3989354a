"""Structured Streaming jobs that update the warehouse from incoming request files between nightly runs.

Each job returns its running query. Checkpoints are kept in the store alongside the output tables, so a restarted job
resumes without losing or duplicating rows. No job uses a watermark, because requests can arrive months late and none
may be dropped.
"""
