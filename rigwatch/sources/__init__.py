"""Readers and writers of every layer and of the serving table."""
