"""Readers and writers: request tables, dictionaries, JSON request lines and exports."""
