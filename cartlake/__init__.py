"""cartlake: a bronze -> silver -> gold retail warehouse built on Spark DataFrames.

Landed shopping-session and promotion-effect records (raw text with lineage) are
typed, cleaned and de-duplicated into silver tables, rolled up into per-session
discounts and net revenue, and exposed as a quarter star schema (dates, stores,
orders) with data-quality checks at every layer.

Sub-packages:

* ``functions``  column expressions: parsing, text keys, calendar attributes
* ``operators``  DataFrame -> DataFrame building blocks (latest-record, rules, checks)
* ``sources``    landing tables, inbox CSV files, table writes and atomic publish
* ``plans``      the silver, gold and report plans composed from operators
* ``streaming``  incremental and streaming maintenance of the silver tables
* ``jobs``       runnable jobs taking ``(spark, data_dir)``
"""

__all__ = ["config"]
