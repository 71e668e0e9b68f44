"""Test data builders and simple, unoptimized reference implementations for computing expected results."""
