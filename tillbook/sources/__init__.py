"""Readers for raw tables, delivered JSON and CSV files, and published exports."""
