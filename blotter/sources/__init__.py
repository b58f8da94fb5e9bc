"""Scans of the input tables and writers of result tables."""
