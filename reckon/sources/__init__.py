"""Readers and writers for every supported dataset format."""
