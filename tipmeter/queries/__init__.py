"""Predefined reports. Each takes a SparkSession and a data folder and returns a DataFrame.

A report runs end to end from the raw tables and writes intermediate output to a scratch folder.
To keep that output, call the underlying job in `tipmeter.plans` with your own output folder.
"""
