"""Readers and writers for Parquet directories, databases, downloads, CSV datasets and the graph store."""
