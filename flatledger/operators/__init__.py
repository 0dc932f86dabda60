"""Reusable DataFrame transformations, composable with ``DataFrame.transform``."""
