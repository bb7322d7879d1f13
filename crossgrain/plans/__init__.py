"""Analyses implemented as DataFrame transformations.

Some trigger Spark jobs while the plan is being built: they measure or checkpoint a small
intermediate result to choose the next step.
"""
