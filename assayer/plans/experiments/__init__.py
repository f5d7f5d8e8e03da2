"""Experiment tracking: the results store and summaries across repeated trials."""
