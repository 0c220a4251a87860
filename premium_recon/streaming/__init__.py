"""Incremental jobs over landing tables read as streams."""
