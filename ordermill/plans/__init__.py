"""Composite jobs built from the operators: pipeline runs and the dashboard refresh."""
