"""Weighted compliance scorecards on Apache Spark."""
