"""Readers and writers for input tables, event services and warehouse tables."""
