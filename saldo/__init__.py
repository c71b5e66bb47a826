"""Saldo: a bank ledger on Spark, from CSV feed ingestion to the monthly trial balance."""

from saldo.period import Period
from saldo.sources.ledger import Ledger
from saldo.sources.warehouse import Warehouse

__all__ = ["Ledger", "Period", "Warehouse"]
