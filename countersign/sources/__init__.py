"""Readers and writers: tables, file-backed topics and the binary report codec."""
