"""riskbeam: credit-risk analytics on Spark DataFrames.

The library studies tables of consumer-loan applications: it loads delivered
CSV lines, profiles class balance and missing values, repairs the employment
sentinel, derives and encodes features, trains, saves, applies and evaluates an
elastic-net logistic regression, and keeps request and outcome tables current
from arrival streams.  Every step is a DataFrame or Spark ML operation, so the
work is partitioned and shuffled by Spark rather than the Python driver.
"""

__all__ = ["schema"]
