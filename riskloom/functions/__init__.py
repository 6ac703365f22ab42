"""Column expressions: row-level logic that runs no job of its own."""
