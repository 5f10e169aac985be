"""Operators for preparing training text: scoring, de-duplication, sharding, packing, search."""
