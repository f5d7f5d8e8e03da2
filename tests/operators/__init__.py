"""Tests for expressions and operators, using small inline datasets."""
