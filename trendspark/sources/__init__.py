"""Readers and writers: tables, CSV/TSV files, text lines and topics."""
