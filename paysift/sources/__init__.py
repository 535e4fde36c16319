"""Schemas, readers, writers and the shared folder for intermediate results."""
