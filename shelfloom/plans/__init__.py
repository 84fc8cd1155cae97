"""Reusable query patterns that stay distributed under heavy key skew."""
