"""Readers with explicit schemas for tables, incoming CSV files and streams."""
