"""Iterative jobs over the payment graph and the tree of announced blocks."""
