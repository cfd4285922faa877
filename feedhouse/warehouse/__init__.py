"""Warehouse table definitions, load strategies, the run ledger and reporting views."""
