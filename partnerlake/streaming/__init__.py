"""Continuous landing of inbox deliveries with Structured Streaming."""
