"""Distributed operators Spark has no single built-in for: positions, order statistics, kNN, graphs, text."""
