"""Binary classifiers. Each is a ``pyspark.ml`` estimator whose model adds a ``score`` column."""
