"""Knowledge graph processing on Spark: dictionary encoding of triples, PageRank, embedding training and evaluation."""

__version__ = "0.1.0"
