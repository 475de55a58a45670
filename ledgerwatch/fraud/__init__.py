"""Suspicious-transaction classifier: feature engineering, class balancing, training and evaluation."""
