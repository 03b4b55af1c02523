"""Operators that clean, judge, search, mix and pack text for training language models."""
