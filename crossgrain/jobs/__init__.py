"""Batch jobs that validate paths, read inputs, apply a plan, then write and return the result."""
