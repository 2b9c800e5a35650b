"""Test data builders, brute-force reference implementations of the operators, and row comparison helpers."""
