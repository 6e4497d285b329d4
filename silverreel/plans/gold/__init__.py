"""Gold-layer analytical reports built from the latest version of every film."""
