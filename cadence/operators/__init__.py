"""Reusable relational building blocks, each a plain DataFrame transformation."""
