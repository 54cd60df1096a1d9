"""Shared test data, reference implementations and comparison helpers."""
