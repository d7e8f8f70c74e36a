"""Scoring, training and persistence for the two rating models."""
