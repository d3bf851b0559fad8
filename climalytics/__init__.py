"""Weather-station analytics and classical models as Spark DataFrame jobs.

Subpackages:

* ``sources``    typed table readers, raw feed parsers and file sinks
* ``functions``  column expressions (dates, clock times, great-circle distance,
                 kernels, small dense vectors)
* ``operators``  reusable DataFrame -> DataFrame building blocks (current
                 readings, extremes, period totals, sampling, stored loads)
* ``plans``      the climate, station network, forecast and data-quality jobs
* ``ml``         k-means, Gaussian mixtures, linear models, neighbour
                 classifiers and naive Bayes over DataFrames
* ``streaming``  Structured Streaming versions of the ingest and climate jobs
"""

__version__ = "0.1.0"
