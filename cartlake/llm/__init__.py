"""Operators that prepare text for training language models: find copies, score, clean, encode and store it."""
