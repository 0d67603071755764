"""Restartable jobs that run all of a domain's standard reports and write the results."""
