"""Generic DataFrame operators with no film- or location-specific logic."""
