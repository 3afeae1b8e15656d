"""Operators: checks, evidence, keyed comparison, nested data, profiles, sketches."""
