"""Column expressions: text cleanup, time scopes, cut-off arithmetic, ids and verdicts."""
