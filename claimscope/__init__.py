"""claimscope: insurance claims and text analytics on Apache Spark.

The library turns raw, header-carrying insurance tables (customers, policies,
claims, complaints, payments) into a per-policy transaction summary and a claim
risk report, counts tokens in text corpora and live line feeds, and generates
large, repeatable, key-related test tables from a declarative spec.

Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
