"""Operators that turn a document corpus into training data, and the jobs that apply them."""
