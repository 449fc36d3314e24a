"""Parsing JSON-lines text with a declared schema and quarantining malformed lines.

A line is good if, trimmed, it is one strict JSON object and nothing else.
Declared fields are read from it by type; one of an unexpected type is null.
All other lines go to quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeropinion.functions.text import trim_space


@dataclass
class ParsedJson:
    parsed: DataFrame

    @property
    def good(self) -> DataFrame:
        return self.parsed.filter(~F.col("_bad")).drop("_bad", "raw")

    @property
    def bad(self) -> DataFrame:
        return self.parsed.filter(F.col("_bad")).select("line_no", "raw",
                                                        F.lit("not a JSON object").alias("reason"))


def parse_annotations(lines: DataFrame, raw_col: str = "raw") -> ParsedJson:
    body = trim_space(raw_col)
    # Within brackets, a second value or stray text after the object shows.
    staged = lines.select("line_no", raw_col, body.alias("_body"),
                          F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).alias("_v"))
    good = (F.col("_body").startswith("{") & F.col("_body").endswith("}") & F.col("_v").isNotNull()
            & F.try_variant_get("_v", "$[1]", "variant").isNull())

    def field(path: str) -> Column:
        return F.try_variant_get(F.col("_v"), f"$[0].{path}", "string")

    def whole(path: str) -> Column:
        return F.when(field(path).rlike(r"\A-?[0-9]+\z"), field(path).try_cast("bigint"))

    return ParsedJson(staged.select(
        "line_no", raw_col, whole("id").alias("id"), field("text").alias("text"), field("emotion").alias("emotion"),
        whole("user.id").alias("user_id"), field("user.lang").alias("user_lang"),
        (~F.coalesce(good, F.lit(False))).alias("_bad")))
