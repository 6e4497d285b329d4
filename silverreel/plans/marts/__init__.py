"""Dimension tables and denormalized data marts for dashboards."""
