"""Graph analysis of the collaboration network, where people are linked by shared films."""
