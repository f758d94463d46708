"""Signature-audit analytics on Spark.

The package loads signature-verification records and signed-PDF metadata into a
Parquet star schema, scores document and user-behaviour risk, reports on trust,
certificate issuers, loyalty and churn, and cleans and reconciles the crawl logs
of files that certificate providers publish.

Layout:

* ``sources``    readers and writers: staging listings, verifier envelopes,
                 gateway request bodies, crawl logs, the warehouse itself.
* ``functions``  column expressions shared by many jobs (time zones, DN parts,
                 fingerprints, validity text, JSON aliases).
* ``operators``  DataFrame-to-DataFrame steps: reports, risk scores, loaders,
                 crawl analytics, PDF corpus jobs.
* ``plans``      runnable jobs of ``(spark, data_dir)`` with documented default
                 parameters, one per report or load.
* ``streaming``  Structured Streaming twins of the batch jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
