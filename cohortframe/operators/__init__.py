"""DataFrame-to-DataFrame transformations. They do not read source data and write only intermediate tables."""
