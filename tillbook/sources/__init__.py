"""Data sources and storage: input tables, CSV exports, scratch space and the warehouse."""
