"""Tests for the models, using synthetic data with a known signal."""
