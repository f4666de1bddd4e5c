"""daybars: daily price bars on Spark.

Raw provider documents are landed, parsed into typed open/high/low/close/volume bars,
merged into a keyed bronze table, deduplicated into silver, turned into rolling gold
features, checked for quality, and used to evaluate a next-day direction classifier
with walk-forward folds. Every step is a DataFrame transformation so that Catalyst
plans it and the cluster runs it.
"""

__version__ = "0.1.0"
