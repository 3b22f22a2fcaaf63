"""Distributed operators: ordering, profiles, tests, models, evaluation, text."""
