"""Removes passages of several lines that the corpus already holds, by content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNKINGS = 16  # ways to cut the same lines; of a passage of five lines over 95% fall into a chunk of its own
PAIRS = 0x5555555555555555  # every other bit


def with_chunks(coded: DataFrame) -> DataFrame:
    """Rows of `coded(_codes)` once for each chunk of two lines or more: at (the first line's number) and lines (their hashes).

    Each chunking rolls over the lines and cuts before or after one line in four:
    where two bits of the line's own hash are zero. Hence a passage is cut alike
    wherever it stands, and its first and last lines can end a chunk whatever lies
    beside them. A stretch that several chunkings give comes once.
    """
    n, none = F.size("_codes"), F.lit(0).cast("bigint")
    set_bits = lambda x: x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(PAIRS))
    inner = F.zip_with(F.slice("_codes", 2, F.greatest(n - 1, F.lit(0))), F.slice("_codes", 1, F.greatest(n - 1, F.lit(0))),
                       lambda line, above: set_bits(line).bitwiseAND(set_bits(F.xxhash64(above))))
    coded = coded.withColumn("_whole", F.concat(F.array(none), inner, F.array(none)))

    def cuts(k: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), n), lambda i: F.call_function("shiftright", F.get("_whole", i), k).bitwiseAND(F.lit(1)) == 0)

    # A stretch is one number: where it starts, then how many lines it has.
    packed = lambda cuts: F.zip_with(cuts, F.slice(cuts, 2, F.size(cuts)), lambda a, b: F.when(b - a > 1, F.shiftleft(a.cast("bigint"), 31) + (b - a)))
    every = F.transform(F.transform(F.sequence(F.lit(0), F.lit(2 * CHUNKINGS - 2), F.lit(2)), cuts), packed)
    found = coded.withColumn("_span", F.explode(F.array_compact(F.array_distinct(F.flatten(every)))))
    at = F.shiftright("_span", 31).cast("int")
    return found.withColumns({"at": at, "lines": F.slice("_codes", at + 1, F.col("_span").bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))})


def _place() -> Column:
    """Orders chunks by document, then the text's hash, then position, in one number."""
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).cast("decimal(19,0)")
    return doc * F.lit(1 << 55).cast("decimal(17,0)") + (F.pmod("_row", F.lit(1 << 24)) * (1 << 31) + F.col("at"))


def remove_known_chunks(docs: DataFrame) -> DataFrame:
    """`docs` with a new text: without the chunks of two lines or more that stand earlier in the corpus.

    Earlier means in a document of smaller doc_id (an integer; null comes last), or
    further up in the same one. The first copy of a chunk stays, so each removed line
    has an equal one left. Chunks are compared by the hashes of their lines, and lines
    of one hash by their bytes; should any differ, all their chunks stay. All rows and
    columns are kept; a text may become empty, and null stays null. Adds n_lines and
    n_removed, which replace columns of those names. Different texts of one id are told
    apart, in an order that follows from their hashes; equal rows are treated alike.
    """
    docs = docs.drop("n_lines", "n_removed")
    row = F.xxhash64("text", "doc_id")
    texts = docs.select("doc_id", row.alias("_row"), F.split("text", "\n", -1).alias("_lines")).filter(F.size("_lines") > 1)
    # Lines that share a hash but differ in a byte are left out, and with them their chunks.
    lines = texts.select(F.explode("_lines").alias("line")).distinct()
    unequal = lines.groupBy(F.xxhash64("line").alias("code")).agg(F.count("*").alias("kinds")).filter("kinds > 1").agg(F.collect_set("code")).scalar()
    placed = with_chunks(texts.select("doc_id", "_row", F.transform("_lines", lambda line: F.xxhash64(line)).alias("_codes")))
    name = [F.xxhash64("lines").alias("name"), F.hash("lines").alias("name2")]  # 96 bits tell lists of lines apart
    placed = placed.select("doc_id", "_row", "at", F.size("lines").alias("n"), *name, F.arrays_overlap("lines", unequal).alias("doubtful"))
    known = placed.groupBy("name", "name2").agg(F.min(_place()).alias("first"), F.count("*").alias("copies"), F.bool_or("doubtful").alias("unsure"))
    known = known.filter("copies > 1 and not unsure").select("name", "name2", "first")
    again = placed.drop("doubtful").join(known, ["name", "name2"]).filter(_place() > F.col("first"))
    numbers = F.sequence("at", F.col("at") + F.col("n") - 1)
    gone = again.groupBy("_row").agg(F.array_distinct(F.flatten(F.collect_list(numbers))).alias("_gone"))
    cut = docs.withColumn("_row", row).join(gone, "_row", "left").withColumn("_lines", F.split("text", "\n", -1))
    cut = cut.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("bigint"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    rest = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    cut = cut.withColumns({"text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest), "n_removed": F.coalesce(F.size("_gone"), F.lit(0)).cast("bigint")})
    return cut.withColumn("n_removed", F.greatest("n_removed", F.lit(0))).select(*docs.columns, "n_lines", "n_removed")


def new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of each of the `documents` without passages of several lines that came earlier."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_known_chunks(docs)
