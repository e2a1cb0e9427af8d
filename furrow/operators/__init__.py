"""Reusable lazy ``DataFrame -> DataFrame`` operators."""
