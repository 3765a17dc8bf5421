"""Readers of stored tables and landed provider pages."""
