"""recallgrid: hazardous-product recall analytics on Spark.

The library turns three recall sources (notices, failed inspections and the
companies involved) into a risk-graded analysis table, derives a JSON-to-text
training dataset from ordered rules, runs data-quality checks and keeps a
queryable history of every run.  Everything is expressed as DataFrame
operations so that Catalyst plans the work and the cluster scales it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
