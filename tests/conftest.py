"""Fixtures for the tests; the definitions live in helpers.py."""

from helpers import data_root, odd_dir, small_dir, spark

__all__ = ["data_root", "odd_dir", "small_dir", "spark"]
