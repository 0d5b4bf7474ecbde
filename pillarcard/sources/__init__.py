"""Readers for measurement tables, workbooks, CSV exports, owner lists and weights."""
