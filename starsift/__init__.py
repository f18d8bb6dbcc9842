"""starsift: review profiling and sentiment modelling on Spark DataFrames.

The package reads raw and merged product-review data, audits and deduplicates
it, derives sentiment labels from star ratings, builds reproducible splits,
vectorises text, trains and evaluates classifiers, and reports metrics and ROC
curves as tables.  Every stage is a Spark job; only model-sized state (capped
vocabularies, coefficients, metric rows) ever reaches the driver.
"""

__all__ = ["session"]
