"""Tests for the readers and writers."""
