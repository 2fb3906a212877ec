"""Transformations, estimators and models over DataFrames."""
