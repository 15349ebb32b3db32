"""Analytics on the web activity of healthcare professionals, built on Spark."""

__version__ = "0.1.0"
