"""Readers and writers for exports, extracts, tables and shared scratch space."""
