"""General-purpose DataFrame operators with no trip- or zone-specific logic."""
