"""Merchants and their terminals."""
