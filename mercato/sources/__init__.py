"""Declared schemas, typed reads of the store tables and snapshot writes."""
