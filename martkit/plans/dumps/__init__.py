"""Restore plain-text SQL dumps into typed tables, or inspect them without restoring."""
