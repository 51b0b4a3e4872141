"""tidemark: economic time-series snapshots, alignment and indicators on Spark.

The library turns landed API responses into a long table of dated snapshots
("bronze"), resolves revisions across snapshots, aligns many series on a shared
date axis with forward fill ("silver"), and derives exchange-rate and money
indicators ("gold").  Every operator is a plain ``DataFrame -> DataFrame``
function built from native Spark expressions; the caller owns the session.

Package layout:

* ``functions``  -- column expressions (date parsing, null-safe arithmetic, JSON).
* ``sources``    -- table readers with fixed schemas, response decoders, sinks.
* ``operators``  -- reusable DataFrame operators (dedup, align, fill, windows...).
* ``plans``      -- jobs of ``(spark, tables_dir)`` composing the operators.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
