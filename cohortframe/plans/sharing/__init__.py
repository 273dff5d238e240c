"""Jobs that prepare subsets of the study for data sharing."""
