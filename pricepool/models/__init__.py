"""Price regressors on the minute table: feature rows, a repeatable split,
linear, tree and neural models, scoring and chart series.

Training rows never leave the executors: the linear and tree models are
MLlib estimators, and the network is trained by averaging per-partition
updates (only its few hundred weights travel).
"""
