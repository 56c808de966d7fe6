"""Analyst-facing tables built from the silver layer, and their data tests."""
