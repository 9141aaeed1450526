"""centrum: Spark-native analytics for ratings, text and labelled vectors.

The library is a set of DataFrame functions and batch/streaming jobs:

* ratings: per-user mean centring and the top products by their highest
  centred rating (``centrum.operators.ratings``);
* text: word counts in several aggregation strategies, corpus statistics
  and vocabulary estimates (``centrum.operators.words``);
* vectors: stratified hash sampling, exact and sample-based silhouette
  scores in closed form, nearest-centre assignment, Lloyd and MLlib
  k-means and k sweeps (``centrum.operators``);
* readers for raw text inputs and rating feeds (``centrum.sources``);
* batch, incremental and streaming jobs that write result tables
  (``centrum.plans``, ``centrum.streaming``).

Every operator takes and returns DataFrames; only bounded results
(per-cluster statistics, centres, one-row scores) reach the driver.
"""

__version__ = "0.1.0"
