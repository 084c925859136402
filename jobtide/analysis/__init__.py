"""Demand, salary and employer analyses beyond the five data marts."""
