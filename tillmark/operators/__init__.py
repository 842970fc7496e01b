"""Reusable DataFrame transformations that are independent of the table layout."""
