"""ratingkit: analyse and predict explicit user-movie ratings with Spark.

The library is a set of DataFrame-in, DataFrame-out functions:

* ``sources``    read the typed tables and parse raw rating and catalogue text;
* ``functions``  column expressions (tag parsing, seeded hashing, validation);
* ``operators``  profiling, tag, sampling, key and ranking operators;
* ``models``     bias models, tag effects, residual factorization, tuning;
* ``streaming``  Structured Streaming jobs over the arriving rating feed;
* ``plans``      named jobs of ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
