"""Parsing raw labelled training lines ``label,id,date,query,user,text``.

Fields are split at every comma, ignoring quotes (the text itself may hold
commas).  The label is field one with surrounding double quotes and spaces
removed; the text is fields six onward joined by spaces and reduced to its
plain words.  Lines with too few fields or a label outside the category
codes are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeropinion.functions.text import keep_plain_words

LABEL_CODES = (0.0, 2.0, 4.0, 6.0)
MIN_FIELDS = 6


@dataclass
class ParsedLines:
    """Rows of every line with the parse outcome; ``good`` and ``bad`` split them."""

    parsed: DataFrame

    @property
    def good(self) -> DataFrame:
        return self.parsed.filter(F.col("reason").isNull()).select("line_no", "label", "text")

    @property
    def bad(self) -> DataFrame:
        return self.parsed.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")

    def counts(self) -> DataFrame:
        """One row: lines read, kept and quarantined."""
        return self.parsed.agg(F.count(F.lit(1)).alias("n_lines"),
                               F.count_if(F.col("reason").isNull()).alias("n_parsed"),
                               F.count_if(F.col("reason").isNotNull()).alias("n_bad"))


def parse_training_lines(lines: DataFrame, codes: tuple[float, ...] = LABEL_CODES) -> ParsedLines:
    line = F.regexp_replace(F.col("line"), "\r\\z", "")
    fields = F.split(line, ",", -1)
    raw_label = F.regexp_replace(F.get(fields, 0), '\\A[" ]+|[" ]+\\z', "")
    label = F.expr("try_cast(_raw_label AS double)")
    staged = lines.select("line_no", "line", fields.alias("_fields"), raw_label.alias("_raw_label"))
    staged = staged.withColumn("label", label)
    reason = (F.when(F.size("_fields") < MIN_FIELDS, F.lit("too few fields"))
              .when(F.col("label").isNull(), F.lit("unreadable label"))
              .when(~F.col("label").isin(*codes), F.lit("unknown label")))
    out = staged.withColumn("reason", reason).withColumn(
        "text", F.when(F.col("reason").isNull(),
                       keep_plain_words(_joined_text(), commas_to_spaces=False)))
    return ParsedLines(out.drop("_fields", "_raw_label"))


def _joined_text():
    """Fields six onward joined by single spaces."""
    f = F.col("_fields")
    return F.array_join(F.slice(f, MIN_FIELDS, F.greatest(F.size(f) - (MIN_FIELDS - 1), F.lit(1))), " ")
