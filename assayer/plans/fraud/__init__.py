"""Fraud ranking: prioritize motor insurance claims for review and estimate the amount at risk."""
