"""Review analytics and sentiment-aware product recommendation on Apache Spark."""

__version__ = "0.1.0"
