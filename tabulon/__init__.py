"""tabulon: ratings analytics and tabular classification on Apache Spark.

The package is organised the way a Spark job is written:

* ``tabulon.sources``   -- table readers with explicit schemas, parsers for delivered
  text files, and the prediction-file writer.
* ``tabulon.functions`` -- column expressions (title year, honorific, tag sets, bins...).
* ``tabulon.operators`` -- DataFrame-to-DataFrame building blocks (joins, aggregates,
  distributed row positions, feature stages).
* ``tabulon.plans``     -- the reports and recipes, each a function of
  ``(spark, root)`` that reads the tables under ``root`` and returns a DataFrame.
* ``tabulon.streaming`` -- Structured Streaming jobs over arriving ratings.
* ``tabulon.models``    -- classifiers, validation and tuning on ``pyspark.ml``.
"""

__version__ = "0.1.0"
