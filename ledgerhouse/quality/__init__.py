"""Data-quality checks, audits and profiles. Each returns its findings as a DataFrame."""
