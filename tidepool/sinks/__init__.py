"""Sinks: idempotent chunk writes, upsert tables and printing."""
