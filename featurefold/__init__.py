"""featurefold: feature engineering, data-quality checks and model validation on Spark.

The library turns raw tabular inputs (a daily sales panel, a purchase log,
an entity table) into feature tables, validation folds, scores and reports,
expressed as DataFrame transformations and MLlib pipelines.
"""

__version__ = "0.1.0"
