"""Batch jobs that read inputs, compose operators and publish to an output folder."""
