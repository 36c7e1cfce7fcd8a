"""Exact Gini decision trees: training, prediction, pruning and evaluation."""
