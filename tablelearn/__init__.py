"""tablelearn: supervised-learning workflows as Spark jobs.

Profile and clean tables, derive features, split and rebalance
reproducibly, fit and score linear, logistic, discriminant, tree and
neural models, and evaluate them with metrics and curves. Every
row-level step is a Spark DataFrame job; the driver only holds state
sized by features, classes, folds or parameters.
"""

__version__ = "0.1.0"
