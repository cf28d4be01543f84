"""Readers and writers for warehouse tables, text files, output directories and versioned tables."""
