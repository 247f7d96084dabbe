"""The customer table specification shared by every loader, writer and lookup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    json_key: str
    spark_type: str
    max_length: int | None = None
    is_key: bool = False
    required_on_load: bool = True


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def key(self) -> str:
        return next(c.name for c in self.columns if c.is_key)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def value_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if not c.is_key]

    @property
    def string_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.spark_type == "string"]

    def by_json_key(self, json_key: str) -> ColumnSpec | None:
        return next((c for c in self.columns if c.json_key == json_key), None)

    def select_in_order(self, df: DataFrame, key_type: str = "bigint") -> DataFrame:
        """Project ``df`` onto the table's columns in table order with stored types."""
        cols: list[Column] = []
        for c in self.columns:
            t = key_type if c.is_key else c.spark_type
            cols.append(F.col(c.name).cast(t).alias(c.name))
        return df.select(*cols)


# The stored customer table: column name, JSON key, Spark type and string limit, in table order.
CUSTOMER = TableSpec(
    name="customer_details",
    columns=(
        ColumnSpec("customer_id", "customerId", "int", None, is_key=True),
        ColumnSpec("customer_name", "customerName", "string", 255),
        ColumnSpec("reg_email", "regEmail", "string", 255),
        ColumnSpec("reg_mob", "regMob", "string", 255),
        ColumnSpec("reg_status", "regStatus", "int", None),
    ),
)

# JSON keys in the order the service renders a row (id, name, phone, email, status).
RESPONSE_KEY_ORDER = ("customerId", "customerName", "regMob", "regEmail", "regStatus")


def spec_from_frame(column_spec: DataFrame, name: str = "customer_details") -> TableSpec:
    """Build a TableSpec from a small column-spec table (position, column_name, json_key, ...).

    The spec table holds one row per column, so collecting it is bounded by the column count.
    """
    rows = column_spec.orderBy("position").collect()
    return TableSpec(
        name=name,
        columns=tuple(
            ColumnSpec(
                r["column_name"], r["json_key"], r["spark_type"], r["max_length"],
                bool(r["is_key"]), bool(r["required_on_load"]),
            )
            for r in rows
        ),
    )
