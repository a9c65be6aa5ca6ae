"""Database-level operations: migrate, replay, copy, resume and repair."""
