"""Detectors, shaping, validation, metrics and leaderboard operators."""
