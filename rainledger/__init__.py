"""Reports, dashboard metrics and evapotranspiration models for daily weather data on Spark."""

__version__ = "0.1.0"
