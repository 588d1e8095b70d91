"""Readers for input tables and writers for warehouse tables, staging files and temporary data."""
