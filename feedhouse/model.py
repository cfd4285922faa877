"""Declarative table definitions, from which DDL, conversions, defaults and constraint checks are derived."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        max_length: Maximum string length, in code points.
        required: Whether the column is NOT NULL.
        default: SQL expression used when the column is absent from the incoming data.
        parent: Foreign key target, as ``layer.table``. The referenced key is that table's first column.
        holds_json: Whether the column contains JSON strings.
    """

    name: str
    data_type: DataType
    max_length: int | None = None
    required: bool = False
    default: str | None = None
    parent: str | None = None
    holds_json: bool = False


@dataclass(frozen=True)
class TableDef:
    """The schema and constraints of a stored table.

    Attributes:
        primary_key: Integer key column, generated for incoming rows that lack it.
        natural_key: Business key columns that identify a dimension member.
        monthly_by: Non-null yyyyMMdd column used to partition the table by month.
        is_log: Whether appends are atomic, allowing jobs to append concurrently.
    """

    layer: str
    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = "id"
    natural_key: tuple[str, ...] = ()
    monthly_by: str | None = None
    is_log: bool = False

    @classmethod
    def like(cls, qualified_name: str, schema: StructType) -> TableDef:
        """Define the table ``layer.name`` with the given schema and no constraints."""
        layer, name = qualified_name.split(".")
        return cls(
            layer,
            name,
            tuple(Field(column.name, column.dataType) for column in schema),
            None,
        )

    @classmethod
    def from_json(cls, text: str | bytes) -> TableDef:
        """Deserialise a definition written by :meth:`to_json`."""
        definition = json.loads(text)
        data_types = (
            column.dataType for column in StructType.fromJson(definition.pop("schema"))
        )
        fields = tuple(
            Field(**spec, data_type=data_type)
            for spec, data_type in zip(definition["fields"], data_types)
        )
        return cls(
            **{
                **definition,
                "fields": fields,
                "natural_key": tuple(definition["natural_key"]),
            }
        )

    def to_json(self) -> str:
        """Serialise the definition to JSON for storage with the table."""
        field_specs = [
            {key: value for key, value in vars(field).items() if key != "data_type"}
            for field in self.fields
        ]
        return json.dumps(
            {**vars(self), "fields": field_specs, "schema": self.schema.jsonValue()}
        )

    @property
    def label(self) -> str:
        """The qualified table name within a warehouse: ``layer.name``."""
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The column sets that must be unique: the primary and natural keys, where defined."""
        primary = (self.primary_key,) if self.primary_key else ()
        return [key for key in (primary, self.natural_key) if key]

    @property
    def parents(self) -> list[str]:
        """The qualified names of the tables referenced by foreign keys."""
        return [field.parent for field in self.fields if field.parent]

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return {field.name: field for field in self.fields}[name]
