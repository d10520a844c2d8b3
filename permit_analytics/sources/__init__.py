"""Scans of the input tables and writers of the output tables."""
