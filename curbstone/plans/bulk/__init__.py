"""The bulk job, which builds SCD2 zone history from daily full snapshots of the zone lookup."""
