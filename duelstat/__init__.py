"""Head-to-head event analytics on Spark: feeds, point-in-time features,
grouped statistics, clustering and score models as DataFrame operators."""

__version__ = "0.1.0"
