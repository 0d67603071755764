"""Analyses of daily case, death and vaccination time series."""
