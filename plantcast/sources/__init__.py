"""Readers for the input tables and raw files."""
