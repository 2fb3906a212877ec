"""Readers, record formats and output storage."""
