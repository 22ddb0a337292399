"""lendflow: Spark jobs that stage, curate and analyse consumer-lending extracts.

Subpackages:

* ``functions`` - column expressions (text clean-up, strict conversions).
* ``sources`` - CSV and Parquet readers and writers, code page 850 decoding.
* ``operators`` - reusable DataFrame operators (checked-broadcast lookups,
  skew-safe running sums, connected components, sampling, merges, models).
* ``plans`` - the curation, enrichment and reporting jobs over the tables.
* ``streaming`` - Structured Streaming jobs over arriving payments and decisions.
"""

__version__ = "0.1.0"
