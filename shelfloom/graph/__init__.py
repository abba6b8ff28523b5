"""Algorithms for directed graphs represented as distinct (src, dst) edges without self-loops."""
