"""Fetcher worklists and reports on request outcomes."""
