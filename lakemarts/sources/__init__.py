"""Readers and writers: source tables, the raw zone, CSV landings, catalog tables."""
