"""Readers with explicit schemas, delivered-file parsers with quarantine, and writers."""
