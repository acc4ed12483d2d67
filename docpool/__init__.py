"""docpool: turn an ad corpus into term weights and one vector per document, on Spark.

The library cleans and tokenizes text, weights terms with TF-IDF over an exact
vocabulary or hash buckets, trains or loads word vectors, and pools them into
document vectors. Every step is a DataFrame-in, DataFrame-out Spark job.
"""

__version__ = "0.1.0"
