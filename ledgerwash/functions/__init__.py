"""Column-level building blocks: patterns, repair rules and CSV tokenizing."""
