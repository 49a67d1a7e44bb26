"""Airline booking analytics on Spark: from a raw change feed to passenger reports."""
