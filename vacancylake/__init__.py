"""Job-market analytics on Spark: postings, extracted fields and visa sponsors."""

__version__ = "0.1.0"
