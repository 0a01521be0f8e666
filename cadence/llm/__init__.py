"""Operators that turn raw web text into training data, and the queries that run them."""
