"""Readers and writers for the raw tables and the job outputs."""
