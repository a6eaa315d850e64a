"""Readers and writers for files, databases, queues, catalog tables and search indexes."""
