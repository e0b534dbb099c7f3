"""Batch jobs that combine operators with stored tables and are safe to rerun after a failure."""
