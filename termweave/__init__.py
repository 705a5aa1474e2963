"""Build, store and analyse a labelled property graph from medical vocabulary tables with Spark."""

__version__ = "0.1.0"
