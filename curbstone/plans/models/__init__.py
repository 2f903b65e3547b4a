"""Machine learning models for trip and zone data."""
