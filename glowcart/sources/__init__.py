"""Readers of the shop's tables and of the event lake."""
