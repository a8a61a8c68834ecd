"""Readers and writers: stored tables, inbox documents, settings, relational databases and report exports."""
