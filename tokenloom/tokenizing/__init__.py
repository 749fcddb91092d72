"""Tokenizers that encode a DataFrame of texts."""
