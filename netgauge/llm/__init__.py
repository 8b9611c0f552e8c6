"""Operators that turn a text corpus into training data: cleaning, de-duplication, mixing, tokens and shards."""
