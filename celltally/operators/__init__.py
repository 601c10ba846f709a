"""Relational building blocks and data-quality checks."""
