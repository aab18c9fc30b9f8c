"""tradehub: supply-chain integration jobs on Apache Spark.

The package loads CSV extracts into replica tables, keeps them current from
incremental extracts and key snapshots, and turns EDI business documents
(850 purchase orders, 944 transfer receipts, 945 shipping advices and 947
inventory adjustments, delivered as XML) into resolved, validated rows and
nested JSON.  Every job is a DataFrame plan; I/O sits at the edges.
"""

__all__ = ["session"]
