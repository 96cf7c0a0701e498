"""Readers for the input tables and the landing (import) jobs."""
