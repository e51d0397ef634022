"""Execution planning utilities: skew handling, size-checked broadcasts and lineage truncation."""
