"""Readers for the input tables, topic folders, change logs and fact tables."""
