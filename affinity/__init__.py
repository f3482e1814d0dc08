"""affinity: conversion analytics and product recommendations on Spark.

From a catalog of insurance plans and logs of favorites and purchases, the
library computes how favorites of one category turn into purchases in
another, models those rates with tree regressors, recommends products by
collaborative filtering, and moves data between catalog tables, files,
relational databases and document stores.
"""

__version__ = "0.1.0"
