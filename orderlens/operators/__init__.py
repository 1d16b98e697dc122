"""Relational building blocks shared by the analyses: order facts, lookups and small reshapes."""
