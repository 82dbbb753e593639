"""revlens: product-review analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators and end-to-end jobs that rank
products by weighted rating and popularity, find each customer's preferred
category, extract key phrases from positive reviews, predict purchase counts,
and build the share and histogram tables that reports draw.

Sub-packages:

* ``functions``  - column expressions (weights, parsed votes, prices, labels)
* ``sources``    - readers and writers (JSON Lines, Parquet, CSV, tables)
* ``operators``  - filters, ratings, joins, top-k, key phrases, sketches, models
* ``plans``      - end-to-end jobs composed from the operators
* ``streaming``  - incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
