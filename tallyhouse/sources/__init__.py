"""Readers for stored tables, live event files, legacy exports and exchange-rate files."""
