"""Product-review analytics on Spark: publish, ingest, profile, derive features, train and score."""

__version__ = "0.1.0"
