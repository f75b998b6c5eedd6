"""Readers and writers for input tables, landed files, warehouse tables and the reporting database."""
