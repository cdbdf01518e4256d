"""Reusable DataFrame transformations that remain correct and parallel under data skew."""
