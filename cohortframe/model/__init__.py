"""The study's domain model: questionnaires, table schemas, the sidecar template and the layout rules."""
