"""Read-only reports on landed files, load runs and loaded prices."""
