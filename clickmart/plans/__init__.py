"""Warehouse models, analytics, topic reports and the gated refresh."""
