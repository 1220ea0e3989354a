"""Unsupervised learning: PCA, clustering, cluster evaluation and market basket analysis."""
