"""Validate lines from multiple datasets against their respective layouts in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyport.functions import fields
from tallyport.functions.fingerprint import fingerprint
from tallyport.functions.quoting import literal
from tallyport.layout import Dataset, Field, day_column
from tallyport.operators.parsing import with_fields
from tallyport.settings import MEASURES, TextFormat

_FIELD_KINDS = ("string", *fields.TYPE_PATTERNS)


def _dataset_lookup_sql(values: Iterable, sql_type: str = "int") -> str:
    """Build SQL that indexes into the constants in ``values`` by the row's ``dataset_no``."""
    return f"get(CAST({literal(list(values))} AS array<{sql_type}>), dataset_no)"


class _FieldSlot(NamedTuple):
    """The nth field of a given type, such as the first date, mapped to its column in each dataset.

    Assigning fields to slots lets one compiled expression handle all layouts. Its size depends
    only on the widest layout.
    """

    name: str
    kind: str
    columns: tuple[Field | None, ...]

    def is_misfit(self, text_format: TextFormat) -> str:
        max_length = _dataset_lookup_sql(
            column and column.max_length for column in self.columns
        )
        return fields.is_misfit(self.name, self.kind, max_length, text_format)

    def key_text(self, text_format: TextFormat) -> str:
        """Build SQL for this slot's row key component, null in datasets where it is a measure."""
        value_sql = fields.canonicalize_field(self.name, self.kind, text_format)
        measure_datasets = [
            str(i) for i, c in enumerate(self.columns) if c and c.name in MEASURES
        ]
        return (
            f"if(dataset_no IN ({', '.join(measure_datasets)}), NULL, {value_sql})"
            if measure_datasets
            else value_sql
        )


class MixedLines:
    """Lines whose ``dataset_no`` is an index into ``datasets``. All layouts must be valid."""

    def __init__(
        self,
        lines: DataFrame,
        datasets: Sequence[Dataset],
        text_format: TextFormat = TextFormat(),
    ):
        self.spark = lines.sparkSession
        self.datasets = list(datasets)
        self.text_format = text_format
        self._lines = with_fields(lines, text_format)
        self._name = _dataset_lookup_sql(
            (dataset.name for dataset in datasets), "string"
        )
        self._has_width = f"size(fields) = {_dataset_lookup_sql(len(dataset.layout) for dataset in datasets)}"
        self._slots = [
            _FieldSlot(f"{kind}_{index}", kind, columns)
            for kind in _FIELD_KINDS
            for index, columns in enumerate(zip_longest(*self._columns_of(kind)))
        ]

    def raw_fields(self) -> DataFrame:
        """Explode lines with the expected field count into one row per field.

        The output columns are ``dataset_no``, ``position``, ``field`` and ``is_misfit``.
        """
        layouts = [dataset.layout for dataset in self.datasets]
        types_sql = _dataset_lookup_sql(
            ([c.spark_type for c in layout] for layout in layouts), "array<string>"
        )
        lengths_sql = _dataset_lookup_sql(
            ([c.max_length for c in layout] for layout in layouts), "array<int>"
        )
        cases = (
            f"WHEN get({types_sql}, position) = '{kind}' THEN "
            + fields.is_misfit(
                "field", kind, f"get({lengths_sql}, position)", self.text_format
            )
            for kind in _FIELD_KINDS
        )
        return (
            self._lines.where(self._has_width)
            .selectExpr("dataset_no", "posexplode(fields) AS (position, field)")
            .selectExpr("*", f"CASE {' '.join(cases)} END AS is_misfit")
        )

    def verdicts(self) -> DataFrame:
        """Return ``table_name``, ``object_key``, ``line_no`` and ``is_valid`` for each line."""
        return self._checked().select("table_name", "object_key", "line_no", "is_valid")

    def row_keys(self) -> DataFrame:
        """Return ``table_name``, ``object_key``, ``day`` and the key fingerprint per valid line.

        The fingerprint covers the dataset name and the typed values of all non-measure columns.
        """
        key_exprs = (expr(slot.key_text(self.text_format)) for slot in self._slots)
        date_expr = expr(fields.cast_field("day", "date", self.text_format)).alias(
            "day"
        )
        row_key = fingerprint(["table_name", *key_exprs])
        return (
            self._checked()
            .where("is_valid")
            .select("table_name", "object_key", date_expr, *row_key)
        )

    def _checked(self) -> DataFrame:
        """Add ``table_name``, one column per slot, the raw ``day`` and ``is_valid`` to each line."""
        slot_columns = {
            slot.name: [c and c.name for c in slot.columns] for slot in self._slots
        }
        slot_columns["day"] = [
            day_column(dataset.column_names) for dataset in self.datasets
        ]
        projection = ", ".join(
            f"{self._field_named(names)} AS {slot}"
            for slot, names in slot_columns.items()
        )
        is_invalid = (
            " OR ".join(slot.is_misfit(self.text_format) for slot in self._slots)
            or "false"
        )
        return self._lines.selectExpr(
            "*", f"inline(array(struct({projection})))"
        ).selectExpr(
            "*",
            f"{self._name} AS table_name",
            f"{self._has_width} AND ({is_invalid}) IS NOT TRUE AS is_valid",
        )

    def _columns_of(self, kind: str) -> list[list[Field]]:
        return [
            [c for c in dataset.layout if c.spark_type == kind]
            for dataset in self.datasets
        ]

    def _field_named(self, names: Sequence[str | None]) -> str:
        """Build SQL that extracts each dataset's named field, or null where the name is None."""
        pairs = zip(self.datasets, names, strict=True)
        positions = (
            None if name is None else dataset.column_names.index(name)
            for dataset, name in pairs
        )
        return f"get(fields, {_dataset_lookup_sql(positions)})"
