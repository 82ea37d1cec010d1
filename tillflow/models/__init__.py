"""Scoring models and their training jobs."""
