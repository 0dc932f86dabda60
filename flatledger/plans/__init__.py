"""Batch jobs for extract, load, publish and report, plus the backfill and refresh pipelines."""
