"""Demand model training, persistence, scoring, evaluation and explainability."""
