"""Runnable queries and report jobs over a folder of input tables."""
