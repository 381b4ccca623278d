"""Analyze trading performance against market sentiment with Apache Spark.

The package is layered. Each layer depends only on those listed above it:

- ``functions``: column expressions, such as strict parsers and named fill metrics.
- ``storage``: file listings, small documents and intermediate results on shared storage.
- ``operators``: DataFrame transformations, including joins, quantiles, reports and features.
- ``sources``: input readers, output writers and table management.
- ``ml``: preprocessing, the profit classifier, clustering and model evaluation.
- ``plans`` and ``streaming``: end-to-end jobs that take paths and write results.
- ``queries``: one function per result, computed from a directory of input tables.
- ``llm``: optional operators for text corpus preparation; no other layer depends on them.
"""

__version__ = "0.2.0"
