"""Read and write tables stored as ``NAME.parquet`` in a single folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyport import storage
from tallyport.functions.url_rules import CONDITIONS, UrlRule, read_rules
from tallyport.layout import Field, Layout
from tallyport.operators.relational import select_layout_columns
from tallyport.settings import DEFAULT_SIDECAR
from tallyport.sources.bucket import LINE_SCHEMA

_LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp_ntz"
_SIDECAR_SCHEMA = "object_key string, body string"
_DELIVERY_SCHEMA = "feed string, delivered_at timestamp_ntz"

# Explicit schemas avoid a schema inference job and make reads fail if a column type has changed.
SCHEMAS = {
    "feed_objects": _LISTING_SCHEMA,
    "feed_sidecars": _SIDECAR_SCHEMA,
    "feed_lines": LINE_SCHEMA,
    "quoted_objects": _LISTING_SCHEMA,
    "quoted_sidecars": _SIDECAR_SCHEMA,
    "quoted_lines": LINE_SCHEMA,
    "column_types": "column_name string, sql_type string",
    "upload_allowlist": "table_name string",
    "checkout_rules": ", ".join(
        ["rule_id bigint", *(f"{name} string" for name in CONDITIONS)]
    ),
    "video_stream": f"""{_DELIVERY_SCHEMA}, udate date, countrycode string, city string, platform string,
        gender string, age string, episodeid string, uniquevisitors int, pageviews int""",
    "tv_streaming": f"""{_DELIVERY_SCHEMA}, date date, udate date, countrycode string, city string,
        platform string, browsertype string, gender string, age string, episodeid string,
        uniqueguids int, pageviews int""",
    "checkout_hits": f"""{_DELIVERY_SCHEMA}, udate date, domainname string, countrycode string,
        platform string, browsertype string, gender string, age string, domain string,
        path string, params string, uniqueguids int, pageviews int""",
    "site_traffic": f"""{_DELIVERY_SCHEMA}, topic string, date date, domain string, countrycode string,
        platform string, browsertype string, gender string, age string, uniquevisitors int,
        pageviews int""",
    "loan_applications": f"""{_DELIVERY_SCHEMA}, topic string, udate date, province string, city string,
        loanamount int, loanpurpose string, creditscore string, approved string,
        uniqueguids int""",
}


def table_layout(name: str) -> Layout:
    return tuple(Field(*column.split()) for column in SCHEMAS[name].split(","))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a new table, failing if it already exists."""
    df.write.parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class SettingTables:
    """A run's three manually maintained config tables, each in Parquet or CSV with a header.

    ``default_sidecar`` provides the column names for datasets without a sidecar.
    """

    spark: SparkSession
    folder: str
    default_sidecar: str = DEFAULT_SIDECAR

    @property
    def address(self) -> str:
        return f"{storage.qualify_path(self.spark, self.folder)} {self.default_sidecar}"

    def _read(self, name: str) -> DataFrame:
        csv_path = f"{self.folder}/{name}.csv"
        if not storage.exists(self.spark, csv_path):
            return read_table(self.spark, self.folder, name)
        df = self.spark.read.csv(csv_path, header=True)
        layout = table_layout(name)
        if unknown_cols := set(df.columns) - {field.name for field in layout}:
            raise ValueError(
                f"{csv_path} has unknown columns: {', '.join(sorted(unknown_cols))}"
            )
        return select_layout_columns(df, layout)

    @cached_property
    def column_types(self) -> DataFrame:
        """The ``sql_type`` of each ``column_name``: date, int or varchar(n)."""
        return self._read("column_types")

    @cached_property
    def allowlist(self) -> DataFrame:
        """The ``table_name`` of every dataset that is accepted from the recurring feed."""
        return self._read("upload_allowlist")

    @cached_property
    def checkout_rules(self) -> list[UrlRule]:
        """The URL rules that identify a completed checkout."""
        return read_rules(self._read("checkout_rules"))

    def copy_to(self, folder: str) -> None:
        """Write the three tables into another folder, as Parquet."""
        for name in ("column_types", "upload_allowlist", "checkout_rules"):
            write_table(self._read(name), folder, name)
