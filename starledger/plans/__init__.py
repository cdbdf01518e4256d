"""Batch jobs that load, merge, compact and publish the stored tables."""
