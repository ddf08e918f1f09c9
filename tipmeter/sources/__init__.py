"""Readers and writers for raw input data and the tables maintained by the jobs."""
