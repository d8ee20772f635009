"""Diagnostic listings, each showing the output of a single pipeline step over a full table.

Run these first when debugging an unexpected value in the mart or the catalog.
"""
