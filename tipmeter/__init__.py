"""Analyse and predict taxi tips with Apache Spark."""
