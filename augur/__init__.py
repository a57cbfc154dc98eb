"""augur: predictive analytics on large tables, as Spark DataFrame jobs.

Profile and clean tables, prepare features, split and resample rows
reproducibly, fit and tune models, backtest them over time, turn scores into
ROC, lift and profit tables, and build and evaluate recommenders -- with the
rows kept on the cluster and only model-sized state on the driver.
"""

__version__ = "0.1.0"
