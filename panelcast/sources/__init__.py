"""Readers for the raw tables and writers for stage outputs."""
