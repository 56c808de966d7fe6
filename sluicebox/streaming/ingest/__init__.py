"""Streams that ingest messages and tables into the data lake."""
