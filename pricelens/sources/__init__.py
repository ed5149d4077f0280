"""Readers and writers of listing layers, metric tables and captured payloads."""
