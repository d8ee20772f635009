"""Reusable DataFrame-to-DataFrame operators, independent of the flight domain and of catalogs."""
