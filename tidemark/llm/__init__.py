"""Operators for building language-model training corpora from text, vector and chat tables."""
