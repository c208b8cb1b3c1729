"""A layered ledger warehouse on Spark: source, raw, stage, analytics, warehouse."""

__version__ = "0.1.0"
