"""Batch jobs that compute the results of a set of runs and write them to the warehouse."""
