"""Iterative training algorithms that learn from preferences and clicks."""
