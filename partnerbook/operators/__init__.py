"""Relational operators of the warehouse, each a function of DataFrames."""
