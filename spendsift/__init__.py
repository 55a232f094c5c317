"""Clean, relabel, featurize and classify financial transactions with PySpark."""

__version__ = "0.1.0"
