"""Reusable DataFrame operators: transforms, checks, profiles, aggregates and graph components."""
