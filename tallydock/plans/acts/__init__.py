"""Queries on acceptance acts: document listings, parsing results and accepted goods."""
