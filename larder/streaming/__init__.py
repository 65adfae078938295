"""Structured Streaming jobs over the ticket-line feed."""
