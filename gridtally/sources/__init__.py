"""Readers that turn tables, log files, feeds and messages into typed rows."""
