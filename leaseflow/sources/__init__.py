"""Readers and writers: export files, stored tables, databases and CSV exports."""
