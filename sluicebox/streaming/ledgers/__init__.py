"""Streams that maintain payment and stock balances across multiple topics."""
