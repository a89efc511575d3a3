"""Readers and writers for message logs, tables and files exchanged with external systems."""
