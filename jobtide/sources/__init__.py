"""Readers and writers for input files, warehouse tables and relational databases."""
