"""Supervised learning: preprocessing, model training, feature selection and evaluation."""
