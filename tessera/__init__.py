"""tessera: Spark jobs for labelled 32x32 colour image data sets.

The package ingests image data in the forms it usually arrives in (decoded
rows, pickled batch files, exported CSV text, TFRecord files), validates and
converts it between those forms, trains and applies a small convolutional
classifier across a cluster, and reports accuracy, loss and data-quality
figures as ordinary DataFrames.

Sub-packages:

* ``functions``  column expressions (one-hot, scaling, reshaping, argmax, loss,
  CSV item parsing, log-line parsing)
* ``sources``    readers for every input form
* ``sinks``      writers for every output form
* ``operators``  reusable DataFrame operators (validation, ordinals, batching,
  duplicates, statistics, neighbour search, clustering)
* ``model``      the network, its parameter table, training and inference jobs
* ``streaming``  Structured Streaming jobs
* ``plans``      the named jobs, each a function of ``(spark, data_dir)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
