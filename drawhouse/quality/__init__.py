"""Data quality: raw feed profiling, quarantine, and checks on the loaded tables."""
