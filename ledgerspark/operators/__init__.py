"""Reusable DataFrame operators: cleaning, rollups, quality rules and analyses."""
