"""Logged, idempotent jobs that write the data marts, overwriting only the days they cover."""
