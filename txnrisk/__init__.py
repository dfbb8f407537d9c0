"""Transaction risk analytics on Spark.

Turns raw card-payment tables into features, validated boosted-tree models and
per-transaction fraud scores, as distributed DataFrame and MLlib jobs:

* ``txnrisk.sources``    declared-schema readers, ingestion, sinks, fingerprints
* ``txnrisk.functions``  column expressions (safe ratios, domain splitting, cuts)
* ``txnrisk.operators``  DataFrame -> DataFrame building blocks (group features,
  profiling, encoding, time positions and splits, metrics, sketches, data quality)
* ``txnrisk.model``      model inputs, boosted-tree fitting, staged scoring
* ``txnrisk.plans``      end-to-end jobs (feature sets, training runs, studies)
* ``txnrisk.streaming``  Structured Streaming versions of ingestion and scoring
* ``txnrisk.queries``    ready-made jobs of the form ``job(spark, data_dir)``

Importing the package has no side effects; nothing starts a Spark session.
"""

__version__ = "0.1.0"
