"""Readers and writers for tables, image directories, CSV files, checkpoints and versioned outputs."""
