"""Batch jobs that read and validate input, run operators and publish the results."""
