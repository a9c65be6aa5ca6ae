"""Snapshots: immutable file exports of a database, used as the input to a migration and its replays."""
