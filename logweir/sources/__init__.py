"""Readers and writers: log files, CSV exports, topics, tables and the shared scratch directory."""
