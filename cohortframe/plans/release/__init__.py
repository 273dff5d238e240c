"""Jobs that build a dataset release."""
