"""Opinion analytics over streams and tables of short public posts, on Spark.

The package filters posts by watched brand keyword and language, cleans and
tokenises their text, scores sentiment with a weighted lexicon, trains and
applies a complaint classifier, discovers topics, keeps running totals and
reports opinion per brand.  Every operator is a DataFrame transformation, a
Spark ML stage or a Structured Streaming query, so the same logic serves batch
and streaming data.

Layout:
    functions/  Column -> Column building blocks (text rules, sentiment, hashing)
    operators/  DataFrame -> DataFrame steps (dedupe, brand tagging, reports, ML)
    sources/    readers and writers (tables, CSV, JSON lines, queue, index, SQL)
    streaming/  Structured Streaming jobs built from the same operators
    plans/      named end-to-end jobs taking (spark, data_dir)
"""

__all__ = ["session"]
