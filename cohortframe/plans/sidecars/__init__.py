"""Jobs that conform and audit the recordings' JSON sidecars."""
