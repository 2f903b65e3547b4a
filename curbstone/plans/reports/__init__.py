"""Reports on curated trips."""
