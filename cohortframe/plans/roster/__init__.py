"""Jobs that update and audit the participant roster."""
