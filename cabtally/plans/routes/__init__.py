"""Analyses of trip routes and durations."""
