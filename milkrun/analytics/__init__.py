"""Reports on producers, lots, the cold chain, the fleet and its costs."""
