"""Jobs that score questionnaires and maintain the phenotype tables."""
