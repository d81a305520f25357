"""Readers for raw CSV and JSON files and for the input tables."""
