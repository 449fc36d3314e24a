"""Readers and writers: input tables, CSV, JSON lines, message queue, search index, SQL tables."""
