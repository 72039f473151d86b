"""Readers: tables, CSV delivery lines, JSON change messages, date-folder drops."""
