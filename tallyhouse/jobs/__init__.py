"""Batch jobs that load and maintain the raw store and the warehouse."""
