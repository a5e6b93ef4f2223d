"""Operators built from DataFrame primitives: ordered scans, tables, retractions, windows."""
