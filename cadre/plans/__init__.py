"""Batch jobs that validate input, run operators and publish the results."""
