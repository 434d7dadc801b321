"""Streaming loads over the landing zone: one landed run per micro-batch."""
