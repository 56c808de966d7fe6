"""Streams that maintain alert and metric tables."""
