"""Whole jobs over a folder of landed tables: one function per report.

Each function takes the session and the folder holding the tables and returns
a DataFrame; nothing is collected. Defaults are the tracked terms, file
patterns and widths of the standard reports.
"""
