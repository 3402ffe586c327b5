"""Readers and writers: input tables, landed payloads, JSON Lines, CSV and map files."""
