"""Column-level building blocks: name resolution, null-like rules, match rules."""
