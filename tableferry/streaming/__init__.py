"""Restartable loads on Structured Streaming. Each run processes all available data and then stops."""
