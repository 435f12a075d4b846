"""meshwork: sparse-matrix and graph analytics as PySpark DataFrame jobs.

* ``meshwork.operators`` — sparse products, label propagation, connected components, skew-safe joins
* ``meshwork.sources`` — text and line-table readers, text sinks, versioned tables
* ``meshwork.functions`` — column expressions for parsing and printing the text formats
* ``meshwork.plans`` — runnable jobs over a folder of tables, file-to-file and resumable jobs
* ``meshwork.streaming`` — Structured Streaming dedupe, loading, components and product
"""

__version__ = "0.1.0"
