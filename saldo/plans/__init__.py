"""Core accounting logic as DataFrame plans that write no tables: legs, turnovers, balances, Form 101."""
