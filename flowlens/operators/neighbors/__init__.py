"""Exact nearest-neighbour search over partitioned training data, and k-NN voting."""
