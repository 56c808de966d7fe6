"""The cleansing stream, which turns order messages into the silver and quarantine layers."""
