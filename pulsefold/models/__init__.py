"""Models that are fitted on the cluster and applied as column expressions."""
