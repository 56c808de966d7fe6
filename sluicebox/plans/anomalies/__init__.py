"""Detection of cross-row anomalies in timing, volume and size, and related predictions."""
