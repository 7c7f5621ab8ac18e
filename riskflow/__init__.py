"""riskflow: consumer-credit risk analytics as Spark jobs.

The package turns borrower, transaction and product tables into one feature row per
client, prepares stratified training data, fits and evaluates boosted-tree default
models, scores and explains applications in batch and streaming, and monitors drift
between historical and current populations.  Every stage is a DataFrame job, so the
same code runs on a laptop session and on a cluster.
"""

__version__ = "0.1.0"
