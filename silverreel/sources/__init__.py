"""Readers for source deliveries and the bronze layer, and table storage."""
