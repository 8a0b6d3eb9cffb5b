"""Ratings, statistical fits and machine learning models for results, laps and telemetry."""
