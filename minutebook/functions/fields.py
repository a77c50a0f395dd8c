"""Helpers for CRM fields, stored as arrays of ``(id, name, value, type_config)`` structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    get,
    lit,
    reverse,
    size,
    transform,
    try_element_at,
    when,
)

from minutebook.functions.numbers import is_digits


def filter_records(records: Column | str, field_name: str, value: str) -> Column:
    """Filter an array to structs whose ``field_name`` equals ``value``, preserving order."""
    return F.filter(records, lambda record: record[field_name] == value)


def get_last_field(fields: Column | str, name: str) -> Column:
    """Return the last field named ``name``, or null. Later duplicates override earlier ones."""
    return try_element_at(filter_records(fields, "name", name), lit(-1))


def get_selected_option(field: Column) -> Column:
    """Return the option name selected by a drop-down field's zero-based index, or null."""
    index = when(is_digits(field["value"]), field["value"].try_cast("int"))
    return get(field["type_config"]["options"], index)["name"]


def with_field_value(fields: Column, name: str, value: Column) -> Column:
    """Set the last field named ``name`` to ``value``; a null ``value`` is a no-op."""
    last_index = size(fields) - array_position(reverse(fields["name"]), name)

    def update_field(field: Column, index: Column) -> Column:
        return when(index == last_index, field.withField("value", value)).otherwise(
            field
        )

    return when(value.isNull(), fields).otherwise(transform(fields, update_field))
