"""DataFrame-to-DataFrame ledger transformations. None of them modifies a stored table."""
