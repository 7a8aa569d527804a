"""Composite operators built from DataFrame operations."""
