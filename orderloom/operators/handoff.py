"""Parse and validate JSON hand-off lines, given as rows of ``file_name`` and ``json_text``."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import MissingInputError
from orderloom.functions import json_text
from orderloom.functions.conditions import lookup
from orderloom.runtime.scaling import with_optimization_barrier, ensure_parallelism
from orderloom.schema import CLEAN_SCHEMA

LINE_KINDS = ("object", "blank", "broken")

# Maps each declared SQL type to the type inferred from its JSON representation.
_INFERRED_JSON_TYPES = {
    "int": "bigint",
    "double": "double",
    "string": "string",
    "timestamp_ntz": "string",
}
_EXPECTED_TYPES = {
    name: _INFERRED_JSON_TYPES[sql_type] for name, sql_type in CLEAN_SCHEMA.items()
}


def is_input() -> Column:
    """Check whether the line comes from a ``.json`` input file rather than a leftover file."""
    return F.col("file_name").endswith(".json")


def line_counts() -> list[Column]:
    """Return ``object_lines``, ``blank_lines`` and ``broken_lines`` aggregates for parsed lines."""
    return [
        F.count_if(F.col("line_kind") == kind).alias(f"{kind}_lines")
        for kind in LINE_KINDS
    ]


def parse(lines: DataFrame) -> DataFrame:
    """Parse each line into an ``item`` column and add its ``line_kind``, one of ``LINE_KINDS``."""
    line = F.col("json_text")
    is_fully_parsed = json_text.is_fully_parsed(line, F.col("item"))
    items = lines.withColumn("item", json_text.parse_object(line, CLEAN_SCHEMA))
    return items.withColumn(
        "line_kind", F.when(is_fully_parsed, "object").otherwise(_line_kind(line))
    )


def clean_items(parsed_lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the passthrough columns and typed item fields of each line that is a valid object."""
    item = F.col("item")
    fields = [
        json_text.cast_value(item[name], sql_type).alias(name)
        for name, sql_type in CLEAN_SCHEMA.items()
    ]
    return parsed_lines.filter("line_kind = 'object'").select(
        *passthrough_cols, *fields
    )


def check_files(lines: DataFrame) -> DataFrame:
    """Report whether each file is a job input and count its lines by kind. Raise if none is.

    If a ``line_id`` column is present, also report the ID of each file's first malformed line.
    """
    if lines.filter(is_input()).isEmpty():
        raise MissingInputError(
            "The hand-off holds no .json file; run the cleaning job."
        )
    agg_exprs = [
        is_input().alias("is_input"),
        F.count("*").alias("line_count"),
        *line_counts(),
    ]
    if "line_id" in lines.columns:
        malformed_line_id = F.when(F.col("line_kind") == "broken", F.col("line_id"))
        agg_exprs.append(F.min(malformed_line_id).alias("first_broken_line_id"))
    classified_lines = ensure_parallelism(lines).withColumn(
        "line_kind", _line_kind(F.col("json_text"))
    )
    return classified_lines.groupBy("file_name").agg(*agg_exprs)


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Infer field types per input file and flag those that differ from the clean schema.

    Expected fields are listed for every file, so a missing one shows as 'absent'. A file's lines
    share only a few structural outlines, so lines are grouped by outline and each is parsed once.
    """
    outline = json_text.outline(F.col("json_text")).alias("outline")
    input_lines = lines.filter(is_input())
    outlines = input_lines.groupBy("file_name", outline).agg(
        F.count("*").alias("lines")
    )
    widest_type = F.get(F.lit(list(json_text.WIDENING_TYPES)), F.max("narrowest"))
    expected_type = lookup(_EXPECTED_TYPES, F.col("field_name"))
    return (
        _explode_field_types(outlines)
        .groupBy("file_name", "field_name")
        .agg(
            F.sum(F.when(F.isnull("narrowest"), 0).otherwise(F.col("lines"))).alias(
                "value_count"
            ),
            F.coalesce(widest_type, F.lit("absent")).alias("inferred_type"),
        )
        .filter((F.col("value_count") > 0) | expected_type.isNotNull())
        .withColumn("is_drift", ~expected_type.eqNullSafe(F.col("inferred_type")))
    )


def _line_kind(line: Column) -> Column:
    return (
        F.when(json_text.is_object(line), "object")
        .when(json_text.is_blank(line), "blank")
        .otherwise("broken")
    )


def _explode_field_types(outlines: DataFrame) -> DataFrame:
    """Return one row per outline and top-level key, with the ``narrowest`` type of its last value.

    Expected fields default to null in every outline, even one that is not a JSON object.
    """
    outline = F.col("outline")
    default_members = json_text.parse_tagged_members(
        F.lit(json.dumps(dict.fromkeys(CLEAN_SCHEMA)))
    )
    parsed_members = F.when(
        json_text.is_object(outline), json_text.parse_tagged_members(outline)
    )
    reversed_members = F.reverse(
        F.coalesce(F.concat(default_members, parsed_members), default_members)
    )
    members_df = with_optimization_barrier(
        outlines.select("file_name", "lines", reversed_members.alias("members"))
    )

    name = F.get("names", "at")
    return (
        members_df.selectExpr(
            "file_name", "lines", "members.key AS names", "members.value AS texts"
        )
        .select(
            "file_name",
            "lines",
            "names",
            F.posexplode_outer("texts").alias("at", "text"),
        )
        .filter(F.array_position("names", name) == F.col("at") + 1)
        .select(
            "file_name",
            "lines",
            json_text.strip_tag(name).alias("field_name"),
            json_text.infer_type_index(F.col("text")).alias("narrowest"),
        )
    )
