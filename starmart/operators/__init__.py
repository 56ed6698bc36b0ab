"""Reusable DataFrame operators over star tables."""
