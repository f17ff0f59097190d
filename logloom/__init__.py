"""Load a web service's JSON application logs into Spark and analyse user activity.

``ingest`` loads log files into the usage table, ``views`` exposes that table to SQL
users, and the report packages build audit, usage and capacity reports from it.
"""

__version__ = "0.1.0"
