"""Whole jobs: the three warehouse stages and the reports built on them."""
