"""Distributed learners, with cross-validation, hyperparameter tuning and stacking."""
