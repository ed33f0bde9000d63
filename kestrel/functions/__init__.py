"""Column expressions: the access-log grammar and browser families, and the scored-line
format."""
