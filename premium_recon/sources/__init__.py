"""Readers of the landing tables and of xlsx workbooks."""
