"""Regression models: training on Spark, scoring, evaluation, explainability and persistence."""
