"""Synthetic sales data and fault injection for load testing and verifying the quality gate."""
