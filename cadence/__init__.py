"""cadence: listening analytics for a music service, built on Spark DataFrames.

The library reads a play log and a song catalog (plus raw delivered log lines and a
catalog change feed) and answers questions about listeners, songs, genres and moods.
Every analysis is a DataFrame-to-DataFrame transformation: the caller owns the
SparkSession and decides where inputs come from and where results go.

Layout:
    functions/  column expressions (strict time parsing, seeded hash keys, labels)
    sources/    table readers, raw CSV line parsing, writers, shared storage paths
    operators/  reusable relational building blocks (top-n per group, sessions, ...)
    plans/      the analyses themselves, grouped by subject
    streaming/  Structured Streaming versions of the log-driven analyses
    jobs        one function per analysis taking (spark, tables_dir)
"""

__version__ = "0.1.0"
