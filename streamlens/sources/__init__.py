"""Readers for the landed tables, text files and language profiles."""
