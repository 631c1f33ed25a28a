"""Reading source tables and writing prepared tables, matches and ledgers."""
