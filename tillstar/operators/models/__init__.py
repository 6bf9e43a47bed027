"""Clustering, principal component analysis, classifiers and evaluation metrics."""
