"""Value checks and typing of text fields, generic over a table spec.

Checks run per column in column order; the first failure names the record's
error column and reason:

* ``missing_required`` -- a required column is NULL;
* ``not_a_number`` -- a number column holds anything but an optional sign,
  digits and an optional fraction (no spaces);
* ``out_of_range`` -- the number, rounded half away from zero to the
  column's scale, does not fit the column type;
* ``too_long`` -- text longer than the column's limit (in characters).

Typing goes through ``decimal(38, scale)``: Spark's decimal cast rounds half
up (away from zero), and ``try_cast`` turns overflow into NULL rather than
an error, which the checks then report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.specs import TableSpec

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def _typed_and_reason(raw: Column, column) -> tuple[Column, Column]:
    """The typed value (NULL when a check fails) and the failure reason (or NULL)."""
    missing = raw.isNull() if column.required else F.lit(False)
    if column.type == "string":
        too_long = (F.length(raw) > column.max_length) if column.max_length else F.lit(False)
        typed = F.when(~too_long, raw)
        reason = (F.when(missing, F.lit("missing_required"))
                  .when(too_long, F.lit("too_long")))
        return typed, reason
    numeric_text = raw.rlike(rf"\A{NUMBER_PATTERN}\z")  # $ would let a final line end pass
    if column.type == "bigint":
        typed = raw.try_cast("decimal(38,0)").try_cast("bigint")
    else:
        typed = raw.try_cast(column.type)
    not_a_number = raw.isNotNull() & ~numeric_text
    out_of_range = raw.isNotNull() & numeric_text & typed.isNull()
    typed = F.when(numeric_text, typed)
    reason = (F.when(missing, F.lit("missing_required"))
              .when(not_a_number, F.lit("not_a_number"))
              .when(out_of_range, F.lit("out_of_range")))
    return typed, reason


def conform_columns(spec: TableSpec, fields: Sequence[Column],
                    dangling: Column | None = None) -> list[Column]:
    """Typed columns of ``spec`` from ``fields`` plus ``error_column`` and ``reason``.

    ``fields`` holds one text expression per spec column (NULL where the
    record has no such field).  A ``dangling`` record gets all values NULL,
    reason ``dangling_escape`` and no error column.
    """
    typed, failures = [], []
    for column, raw in zip(spec.columns, fields):
        value, reason = _typed_and_reason(raw, column)
        typed.append((column.name, value))
        failures.append(F.when(reason.isNotNull(),
                               F.struct(F.lit(column.name).alias("c"), reason.alias("r"))))
    first = F.coalesce(*failures)
    is_dangling = dangling if dangling is not None else F.lit(False)
    out = [F.when(~is_dangling, value).cast(spec.schema[name].dataType).alias(name)
           for name, value in typed]
    out.append(F.when(~is_dangling, first.getField("c")).alias("error_column"))
    out.append(F.when(is_dangling, F.lit("dangling_escape"))
               .otherwise(first.getField("r")).alias("reason"))
    return out


def positional_fields(spec: TableSpec, fields: Column) -> list[Column]:
    """Field i binds to column i; missing trailing fields are NULL, extra ones ignored."""
    return [F.get(fields, i) for i in range(spec.width)]
