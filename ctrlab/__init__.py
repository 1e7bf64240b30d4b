"""ctrlab: click-through-rate modelling of advertising bid requests on Apache Spark.

The package cleans raw bid-request logs, decodes interest and carrier codes against
dictionary tables, profiles missing data, builds keyed train/test splits, indexes
categorical features, trains and evaluates a logistic-regression click model and
scores new JSON request lines, in batch or as a stream.  Everything is expressed with
the DataFrame, SQL, ``pyspark.ml`` and Structured Streaming APIs so that the work is
partitioned and shuffled by Spark; Python only builds plans.

Layout:

* ``ctrlab.functions``  Column expressions (cleaners, dictionary lookups, split hashing).
* ``ctrlab.operators``  DataFrame -> DataFrame operators (cleaning, profiling, sampling,
  deduplication, features, model, metrics, reports).
* ``ctrlab.sources``    Readers and writers: tables, dictionaries, JSON request lines, CSV.
* ``ctrlab.plans``      Runnable jobs of ``(spark, tables_dir)`` that read the tables and
  compose operators; one function per report or job.
* ``ctrlab.streaming``  Structured Streaming versions of cleaning, deduplication, hourly
  counts and scoring.
"""

__version__ = "0.1.0"
