"""Image classification pipelines on Apache Spark: data preparation, training, scoring, evaluation and ensembling."""

__version__ = "0.3.0"
