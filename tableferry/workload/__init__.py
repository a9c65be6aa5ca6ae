"""Read query workloads, run them on a migration's source and target, and validate the results."""
