"""Reusable DataFrame transforms the reports are composed of."""
