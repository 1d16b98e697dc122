"""The analyses: each function takes a Dataset and returns a lazy DataFrame."""
