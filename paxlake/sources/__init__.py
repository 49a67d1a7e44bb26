"""Readers and writers for booking files, CSV, Parquet tables and scratch space."""
