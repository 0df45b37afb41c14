"""Warehouse exports: file extracts, relational database loads and validated SQL queries."""
