"""Readers for the warehouse tables, SQL statements, object stores and file formats."""
