"""Scans and sinks: landed tables, poll bodies, response files, the bar store and SQL tables."""
