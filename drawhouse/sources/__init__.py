"""Data sources and sinks: feed tables, delimited files, stored tables and databases."""
