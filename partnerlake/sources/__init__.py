"""Readers and writers: the inbox, delimited snapshot lines and layer tables."""
