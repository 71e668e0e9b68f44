"""Readers that parse raw API responses, archives and stored tables into typed DataFrames."""
