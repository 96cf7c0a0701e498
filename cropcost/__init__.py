"""Crop-production economics on Spark.

Loads farm plans, catalogs, price files, regional crop budgets, a document
store of budgets and agricultural survey extracts; cleans vocabularies and
units; estimates input needs, production cost, the timing of that cost and net
return; and publishes nested documents, regional matrices and partitioned CSV.

Every operator is a function from DataFrames to a DataFrame built from Spark
built-ins, so Catalyst plans the whole job.
"""

__all__ = ["config", "sources", "functions", "operators", "plans", "streaming"]
