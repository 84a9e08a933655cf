"""Wiring of models into full builds, and table maintenance jobs."""
