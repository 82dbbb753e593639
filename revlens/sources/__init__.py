"""Readers and writers: tables, raw JSON Lines, CSV and JSON result extracts."""
