"""revlens: review, rating and basket analytics as Spark DataFrame jobs.

The package is organised by role:

* ``revlens.sources``   - declared table schemas, readers and writers (parquet,
  JSON lines, CSV, text reports, keyed tables that accept upserts).
* ``revlens.functions`` - Column-level helpers (normalisation, clamping,
  hashing, report formatting).  They build expressions only.
* ``revlens.operators`` - reusable DataFrame-to-DataFrame building blocks
  (baskets, dense ids, frequent itemsets, MinHash/LSH, Pearson weights ...).
* ``revlens.plans``     - the named batch jobs; each takes ``(spark, data_dir)``
  and returns a DataFrame.
* ``revlens.streaming`` - Structured Streaming jobs with restartable progress.
"""

__version__ = "0.1.0"
