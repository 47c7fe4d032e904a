"""Imputation, clustering, similarity search and anomaly detection for site documents."""
