"""Idempotent writers whose output stays consistent when a write is retried or interrupted."""
