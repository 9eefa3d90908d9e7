"""Validate delimited lines and parse them into typed rows, without shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tallyport.functions import fields
from tallyport.functions import object_keys as keys
from tallyport.functions.barrier import once
from tallyport.functions.quoting import literal
from tallyport.layout import Dataset, Field, Layout, get_layout, make_unique_name
from tallyport.operators.relational import select_layout_columns
from tallyport.settings import TextFormat

SOURCE_COLUMNS = ("feed", "object_key")

REJECT_LAYOUT = (
    Field("feed", "string"),
    Field("table_name", "string"),
    Field("object_key", "string"),
    Field("line_no", "bigint"),
    Field("line", "string"),
    Field("reason", "string"),
    Field("column_name", "string"),
)

# Line-level error codes: malformed quoting and wrong field count.
_MISQUOTED, _MISCOUNTED = -2, -1


def with_fields(lines: DataFrame, text_format: TextFormat) -> DataFrame:
    """Split ``line`` into the array column ``fields``, evaluating the split only once."""
    return lines.withColumn(
        "fields", once(expr(fields.split_line("line", text_format)))
    )


def parsed_layout(dataset: Dataset, keep: Sequence[str] = ()) -> Layout:
    """Return the source columns in ``keep``, then the dataset's columns if its layout is valid.

    Source columns are renamed if they collide with a supplier column name.
    """
    source_fields = tuple(
        Field(make_unique_name(name, dataset.column_names), "string") for name in keep
    )
    return source_fields + (() if dataset.flaw else dataset.layout)


def select_with_source_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Select ``SOURCE_COLUMNS`` followed by the columns of ``layout``.

    ``df`` must have been parsed with ``keep=SOURCE_COLUMNS``.
    """
    source_fields = get_layout(df)[: len(SOURCE_COLUMNS)]
    return select_layout_columns(df, source_fields + layout).toDF(
        *SOURCE_COLUMNS, *(f.name for f in layout)
    )


class ParsedLines:
    """A dataset's lines, parsed by position against its layout into valid rows and rejects.

    ``keep`` lists the source metadata columns to retain: ``feed``, ``object_key`` or both.
    """

    def __init__(
        self,
        lines: DataFrame,
        dataset: Dataset,
        text_format: TextFormat = TextFormat(),
        keep: Sequence[str] = (),
    ):
        self.dataset = dataset
        layout = () if dataset.flaw else dataset.layout
        self.layout = parsed_layout(dataset, keep)
        self._sources = [*keep, *(f"value_{index}" for index in range(len(layout)))]

        value_exprs = []
        error_cases = [f"WHEN fields IS NULL THEN {_MISQUOTED}"]
        error_cases.append(f"WHEN size(fields) != {len(layout)} THEN {_MISCOUNTED}")
        for index, column in enumerate(layout):
            field = f"get(fields, {index})"
            kind = column.spark_type
            is_invalid = fields.is_misfit(field, kind, column.max_length, text_format)
            value_exprs.append(
                f"{fields.cast_field(field, kind, text_format)} AS value_{index}"
            )
            error_cases.append(f"WHEN {is_invalid} THEN {index}")
        # `fault` holds the line-level error code if any, else the index of the first invalid field.
        self._parsed = with_fields(
            lines.withColumn("feed", keys.feed()), text_format
        ).selectExpr("*", *value_exprs, f"CASE {' '.join(error_cases)} END AS fault")

    def rows(self, observation: Observation | None = None) -> DataFrame:
        """Return the valid rows in ``layout``.

        Line counts are available from ``observation`` once the rows have been written.
        """
        parsed = self._parsed.selectExpr("fault", *self._sources)
        if observation is not None:
            metrics = (
                "count(*) AS n_lines",
                "count(fault) AS n_invalid",
                "min(fault) AS fault",
            )
            parsed = parsed.observe(observation, *map(expr, metrics))
        return (
            parsed.where("fault IS NULL")
            .drop("fault")
            .toDF(*(f.name for f in self.layout))
        )

    def rejects(self) -> DataFrame:
        """Return the invalid lines in ``REJECT_LAYOUT``.

        Line-level reasons are 'layout' (invalid layout), 'quoting' and 'field_count'. Otherwise the
        reason is 'date', 'int' or 'length', depending on the type of ``column_name``, the first
        column that fails validation.
        """
        dataset = self.dataset
        field_reasons = [
            "length" if f.spark_type == "string" else f.sql_type for f in dataset.layout
        ]
        line_reason = f"if(fault = {_MISQUOTED}, 'quoting', 'field_count')"
        if dataset.flaw:
            line_reason = "'layout'"
        return self._parsed.where("fault IS NOT NULL").selectExpr(
            "feed",
            f"{literal(dataset.name)} AS table_name",
            "object_key",
            "line_no",
            "line",
            f"coalesce(get({literal(field_reasons)}, fault), {line_reason}) AS reason",
            f"get({literal(dataset.column_names)}, fault) AS column_name",
        )

    def explain_fault(self, error_code: int) -> str:
        """Return the error message for the ``fault`` code reported by an observation."""
        if error_code == _MISQUOTED:
            return "a quoted field isn't closed at its end"
        if error_code == _MISCOUNTED:
            return f"a line doesn't have {len(self.dataset.layout)} fields"
        column = self.dataset.layout[error_code]
        return f"a field doesn't fit {column.name} {column.sql_type}"
