"""Prediction and scoring models trained on the shop's data.

Each supervised model is fitted on a training split and returns its predictions for the holdout set
alongside the ground truth, so every run also evaluates the model.
"""

DEFAULT_CUTOFF = "2024-03-11 00:00:00"
