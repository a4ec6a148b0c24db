"""Structured Streaming jobs over season-total deliveries."""
