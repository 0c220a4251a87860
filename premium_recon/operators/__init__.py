"""DataFrame-to-DataFrame building blocks: extract merge, skew-safe joins, statement sections, ledger."""
