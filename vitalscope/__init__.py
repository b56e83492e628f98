"""vitalscope: antenatal risk screening analytics on Apache Spark.

The package turns a tabular classification workflow (curate labelled vitals,
profile them, split and standardise them, train a small class-weighted neural
network, score new records and evaluate the results) into DataFrame jobs that
partition and shuffle their work across a cluster.

Sub-packages:

* ``functions`` -- column expressions (keyed draws, array helpers) and the
  NumPy kernels run inside Arrow-batched UDFs.
* ``sources`` -- table schemas, readers and model/scaler storage.
* ``operators`` -- reusable DataFrame -> DataFrame steps.
* ``plans`` -- the jobs users run, each taking ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of ingestion, scoring and
  field metrics.
"""

__version__ = "0.1.0"
