"""Generic DataFrame operators, free of ledger column names."""
