"""Batch jobs and the landing-folder entry points."""
