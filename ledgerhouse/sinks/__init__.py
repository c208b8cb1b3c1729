"""Sinks for layer folders, the snapshot archive, warehouse tables and external databases."""
