"""Least-squares regression with region fixed effects, for any number of regions.

No dummy variables are created. Demeaning within regions (Frisch and Waugh 1933; Lovell 1963) reduces the problem to
a linear system with one unknown per slope, whose entries are computed with standard aggregations.
"""
