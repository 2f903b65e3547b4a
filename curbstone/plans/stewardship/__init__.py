"""The governed zone table, maintained by data stewards through upserts, approvals and rollbacks."""
