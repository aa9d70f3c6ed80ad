"""Blood results."""
