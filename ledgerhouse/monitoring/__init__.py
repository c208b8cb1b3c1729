"""Log-based monitoring of the nightly jobs."""
