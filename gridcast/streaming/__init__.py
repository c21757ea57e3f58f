"""Structured Streaming over the ride-request feed."""
