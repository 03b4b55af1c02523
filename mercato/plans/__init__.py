"""Composite reports and runnable jobs over a folder of store tables."""
