"""PySpark bronze, silver and gold layers for a film catalogue's daily deliveries."""

__version__ = "0.1.0"
