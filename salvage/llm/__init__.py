"""Operators that turn a document corpus into training data: filtering, de-duplication, mixing, packing, encoding."""
