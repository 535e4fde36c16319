"""Analyses implemented as DataFrame transformations.

Unless documented otherwise, ``payments`` and ``companies`` are the cleaned tables produced by
``paysift.operators.cleaning``. Thresholds are keyword arguments.
"""
