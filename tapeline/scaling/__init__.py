"""DataFrame utilities for balanced, deterministic processing of large, skewed tables.

This package contains no trade-specific logic.
"""
