"""Operators that turn raw text into training data for language models.

Each operator takes DataFrames and the names of the columns it reads. Reporting operators return
only their result columns, while operators that filter or rewrite documents preserve the input
columns, so additional input columns cannot cause name collisions.
"""
