"""Sinks for wide events and their corresponding readers."""
