"""Shared storage utilities for file listings, small JSON documents and intermediate results."""
