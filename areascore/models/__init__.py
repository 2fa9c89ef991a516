"""Condition classifiers: training, calibration, hyperparameter search and persistence."""
