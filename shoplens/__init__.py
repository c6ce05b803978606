"""shoplens: retail feature tables and machine-learning jobs on Spark.

The library turns four raw shop tables (till lines, the item catalog, web
click events and product reviews) into feature tables, then segments
customers, predicts category interest, classifies review sentiment, finds
review topics and mines market baskets. Every job is a Spark DataFrame plan
or a ``pyspark.ml`` estimator; results come back as ordinary DataFrames.

Layout:

* ``shoplens.sources``   reading the source tables, storing feature tables,
                         CSV and matrix file sets, model folders.
* ``shoplens.functions`` column expressions: labels, tokenising, hashing.
* ``shoplens.operators`` DataFrame -> DataFrame building blocks: pivots,
                         baskets, ordering, features, models, metrics.
* ``shoplens.plans``     the end-to-end jobs, each ``job(spark, root)``.
* ``shoplens.streaming`` incremental versions of two jobs.
"""

__version__ = "0.1.0"
