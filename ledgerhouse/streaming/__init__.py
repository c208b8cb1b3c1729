"""Structured Streaming versions of the data layer and monitoring jobs.

All jobs process late data. Results are independent of batch boundaries, arrival order and restarts.
"""
