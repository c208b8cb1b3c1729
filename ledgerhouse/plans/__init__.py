"""End-to-end jobs that move tables from one layer to the next."""
