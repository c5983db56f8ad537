"""Composite jobs: benchmarks, accuracy, sweep bookkeeping and coverage."""
