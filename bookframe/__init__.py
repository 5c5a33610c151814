"""Order-book analytics on Spark.

Rebuilds limit-order books from captured exchange frames, derives quote
metrics and research features, builds training samples and splits, prices
orders against quotes, and audits capture quality.  Every operator is a lazy
``DataFrame -> DataFrame`` function; the ``plans`` package wires operators to
tables on disk and ``streaming`` runs the incremental variants.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
