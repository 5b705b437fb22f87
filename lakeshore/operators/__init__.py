"""Reusable table operations expressed as DataFrame transformations."""
