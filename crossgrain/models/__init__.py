"""Iterative algorithms and machine learning models for users and movies."""
