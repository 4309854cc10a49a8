"""Joins, windows and graph searches that stay parallel under heavy key skew."""
