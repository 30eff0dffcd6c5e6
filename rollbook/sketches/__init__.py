"""Sketch-based approximations for queries whose exact answer requires a full-table shuffle."""
