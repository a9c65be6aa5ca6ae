"""Sinks for loading tables into target systems."""
