"""Data sources and sinks: input files, stored tables, topics and the run log."""
