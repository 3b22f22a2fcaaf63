"""Typed readers for the input tables and the ingest and load jobs built on them."""
