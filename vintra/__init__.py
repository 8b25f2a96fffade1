"""vintra: grade prediction and risk-based selective verification on Spark.

Two families of jobs share this package:

* quality regression - turn lab measurements into features, make reproducible
  splits and folds, fit linear and random-forest models, and score them;
* selective verification - calibrate per-drive failure scores, weigh every
  stored file by the data it exposes, and pick the fewest files to re-read so
  that the error rate left in each batch meets a target.

Every operator takes and returns Spark DataFrames (or Column expressions) and
runs on the cluster; only model-sized results (coefficients, a few moments)
ever reach the Spark driver.
"""

__version__ = "0.1.0"
