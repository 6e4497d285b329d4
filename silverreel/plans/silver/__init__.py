"""Building, publishing and inspecting the eight flat silver tables."""
