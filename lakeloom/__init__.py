"""lakeloom: Spark-native lake ETL.

Turns raw landing data (payment CSV objects, bike-share station feeds, shop change logs
and CRM exports) into clean, queryable lake tables using only the DataFrame, SQL and
Structured Streaming APIs.

Layout:
    functions/  column expressions (missing tokens, strict numbers and dates, JSON values,
                text normalization, hashing, UTC calendar helpers)
    sources/    readers: landing CSV, object manifest, JSON records, HTTP fetch, JDBC ranges
    sinks/      writers: Parquet overwrite/append, versioned tables, session catalog tables
    operators/  DataFrame -> DataFrame steps (profiling, cleaning, aggregates, feed parsing,
                change-log folding, entity resolution, marts, masking, analytics)
    plans/      end-to-end jobs and named queries over a folder of tables
    streaming/  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
