"""Quality checks for answers, items and scales."""
