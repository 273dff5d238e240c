"""Building blocks that keep jobs balanced under data skew and recoverable after executor loss."""
