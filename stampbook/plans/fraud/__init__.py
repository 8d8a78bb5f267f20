"""Fraud detection signals for card and terminal misuse."""
