"""Reusable distributed operators: global ordering, shares, growth and basket pairs."""
