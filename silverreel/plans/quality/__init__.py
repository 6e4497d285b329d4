"""Data quality reports on errors in deliveries and the values that silver silently repairs."""
