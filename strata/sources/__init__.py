"""Readers, schemas, scratch storage and publishing of warehouse tables."""
