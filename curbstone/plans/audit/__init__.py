"""Audit log reporting and reconciliation."""
