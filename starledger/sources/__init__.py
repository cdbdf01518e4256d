"""Data sources and storage: input tables, dump folders, the review store and scratch space."""
