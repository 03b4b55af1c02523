"""Structured Streaming jobs for the checkout and order-event logs."""
