"""Predefined jobs for the school meals dataset. Each takes a SparkSession and a data directory.

Each ``*_sql`` module defines equivalent DuckDB queries for the corresponding jobs, as an independent check.
"""
