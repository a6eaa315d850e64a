"""Batch jobs: the nightly load and the reports built on the stored tables."""
