"""Structured Streaming jobs.

Sales can arrive years late and must still be counted, so no job sets a watermark: results do not
depend on row order or micro-batch boundaries. Every sink is idempotent under micro-batch replay, so
a job restarted on the same folder resumes without data loss or duplicates.
"""
