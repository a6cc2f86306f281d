"""stancekit: sentiment analytics over forum comments, built on Spark.

The library cleans comment text into punctuation-aware n-gram terms with
native Spark expressions, trains and cross-validates a positive and a
negative logistic-regression classifier with MLlib, scores comments at
scale and reports sentiment rates by thread, day, region and vote score.

Layout:

* ``functions``  Column -> Column expressions (text cleaning, hashing, dates).
* ``sources``    readers, writers, working copies and raw JSON-line ingest.
* ``operators``  DataFrame -> DataFrame building blocks (corpus, rates, ...).
* ``ml``         vocabulary, classifiers, evaluation and the saved model.
* ``plans``      whole jobs over a folder of tables, such as the report run.
* ``streaming``  Structured Streaming versions of ingest, scoring and reports.
"""

__version__ = "0.1.0"
