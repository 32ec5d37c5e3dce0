"""DataFrame operators: manifest building, scoped counts, verdicts, history checks and diagnostics."""
