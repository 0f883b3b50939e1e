"""Readers and writers: input tables, message batches, bronze JSON-lines
folders, the raw event table and the historical journal."""
