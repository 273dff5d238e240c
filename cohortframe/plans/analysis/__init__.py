"""Statistical analysis of the roster and the stored scores."""
