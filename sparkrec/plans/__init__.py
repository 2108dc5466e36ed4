"""Whole jobs over a folder of input tables."""
