"""Batch jobs that read from the given locations, apply operators and write the results."""
