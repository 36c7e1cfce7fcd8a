"""DataFrame transformations for preprocessing, profiling, modeling and evaluation."""
