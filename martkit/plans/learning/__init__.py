"""Lightweight machine learning models trained on flight and catalog data."""
