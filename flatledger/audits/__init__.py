"""Data audits for fetch coverage, load reconciliation, timeliness and data quality."""
