"""Batch jobs that chain sources, operators and models, and write to an output folder."""
