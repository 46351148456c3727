"""terrace: lakehouse ingestion and curation on Spark.

Raw (landed files and broker messages appended with lineage), curated
(typed rows checked by named quality rules, with quarantine), history
(change logs folded into slowly changing dimensions) and marts (summary
tables such as the customer 360 view), all expressed as DataFrame and
Structured Streaming jobs.
"""

__version__ = "0.1.0"
