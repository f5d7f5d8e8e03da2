"""Distributed machine learning models.

Classifiers are fitted on rows with an MLlib vector ``features``, a class index ``label`` and an
optional ``weight``. Their ``score`` method adds a ``probs`` column with one probability per class.
"""
