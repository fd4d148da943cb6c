"""Readers for tables, click files, line files and topics."""
