"""Baseline and explanation models that are learned from data rather than predefined."""
