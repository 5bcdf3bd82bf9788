"""Generic DataFrame transformations with no weather-specific logic."""
