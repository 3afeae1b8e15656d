"""Checks that stay current while target files keep arriving."""
