"""plantcast: predictive-maintenance analytics on Apache Spark.

Two data domains share one engine:

* fault events from plant controllers -> per-component look-ahead failure
  labels, history features, rankings and classifiers;
* machining signals and wear readings -> per-pass signal features, wear
  regressors, wear status and remaining useful life.

Everything is expressed with DataFrame / SQL / ``pyspark.ml`` so Catalyst
plans the work; Python runs only inside Arrow-batched UDFs (FFT, the compact
per-component learner, file parsing).
"""

__version__ = "0.1.0"
