"""Idempotent writers that make it safe to retry a run or batch."""
