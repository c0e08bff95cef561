"""Readers and writers: input tables, CSV, databases, manifests, the quality report and stored tables."""
