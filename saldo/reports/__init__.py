"""Management reports on accounts, balances, currencies and turnovers."""
