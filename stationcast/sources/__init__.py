"""Readers and writers for input tables, CSV dumps, result tables and exports."""
