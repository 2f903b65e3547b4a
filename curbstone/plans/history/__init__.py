"""Point-in-time, change and approval reports on the governed zone history."""
