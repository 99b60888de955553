"""tessera: tiled-signal feature tables and model evaluation on Apache Spark.

The package turns interval signals (per-base coverage stored as runs) into
model-ready feature tables and judges models trained on them:

* ``sources``   - readers/writers for annotation lines, BED intervals, region tables.
* ``functions`` - column expressions (cell types, feature-name parsing, seeded draws).
* ``operators`` - DataFrame-in / DataFrame-out building blocks (tiling, the binned
  interval-overlap reduction, normalisation, reshaping, splits, sampling, balancing,
  metrics, ROC curves, attribution tables, pyspark.ml model fitting).
* ``plans``     - complete jobs over a folder of Parquet tables, each a function of
  ``(spark, data_dir)`` that returns a DataFrame and writes its stage outputs.
"""

__version__ = "0.1.0"
