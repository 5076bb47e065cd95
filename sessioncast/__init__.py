"""Turn raw web-session logs into features and per-visitor revenue forecasts on Spark."""

__version__ = "0.1.0"
