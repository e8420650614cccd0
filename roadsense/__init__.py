"""roadsense: road-traffic incident analytics on Spark.

The package cleans incident export tables, labels incidents by how long they
took to clear, derives model features, trains and serves a boosted-tree
ensemble, and computes dashboard, listing, similarity and feedback results.
Everything is expressed with the DataFrame and Structured Streaming
APIs so that it runs unchanged from a laptop to a large cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
