"""Compact sketches for approximate queries over the lake, with known error bounds."""
