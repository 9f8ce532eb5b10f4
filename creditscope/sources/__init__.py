"""Readers and writers: raw deliveries, CSV exports and stored tables."""
