"""tessera: train, evaluate and compare tabular classifiers as Spark jobs.

The package cleans a labelled table, makes exact repeatable splits and folds, fits
seven classifier families (nearest neighbours, categorical naive Bayes, least
squares, logistic regression, linear and quadratic discriminant analysis and CART
trees) and reports metrics, sweeps and feature rankings as DataFrames.  Every pass
over the rows runs on Spark; only model-sized results reach the driver.

Layout:
  sources    declared schemas, validated reads, quarantine of bad rows
  functions  column-expression helpers shared by the operators
  operators  DataFrame -> DataFrame building blocks (cleaning, quantiles, splits,
             scaling, models, metrics)
  plans      end-to-end jobs over a folder of tables
  streaming  incremental versions of the ingestion and scoring jobs
"""

__version__ = "0.1.0"
