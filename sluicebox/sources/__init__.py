"""Readers for data lake tables and CDC topics."""
