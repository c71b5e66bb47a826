"""Column expressions for money, accounts, dates and text parsing, using only Spark built-ins."""
