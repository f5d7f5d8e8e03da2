"""Graph influence analysis of where misleading videos and searches lead viewers."""
