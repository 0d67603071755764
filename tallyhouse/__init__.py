"""PySpark analytics for sales and inventory tables, nested web sessions and daily epidemic time series."""

__version__ = "0.1.0"
