"""Structured Streaming queries over the message topic, the alert table and log directories."""
