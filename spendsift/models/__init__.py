"""Classifiers trained iteratively over a partitioned matrix, and their hyperparameter search."""
