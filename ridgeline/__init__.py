"""ridgeline: data preparation, model fitting and evaluation as Spark DataFrame jobs.

Subpackages:

* ``sources``   declared schemas, table readers and writers, shared output folders
* ``functions`` column expressions: seeded hashing, geography, text normalisation, vectors
* ``operators`` DataFrame operators and fitted models (profiling, cleaning, features,
  sampling, linear and tree models, neural networks, clustering, decomposition, metrics)
* ``plans``     named jobs over the domain tables, each a function of (spark, root)
* ``streaming`` Structured Streaming versions of the ingest, profiling and scoring jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
