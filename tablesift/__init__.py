"""tablesift: missing-value reports and outlier detection on Spark DataFrames."""

__version__ = "0.1.0"
