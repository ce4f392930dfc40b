"""Persist the payload keys added by backfills so that later merges and rebuilds also read them."""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse import filesystem
from tallyhouse.functions.fields import FIELDS, Field


def payment_fields(spark: SparkSession, warehouse: str) -> dict[str, Field]:
    """Return the payment fields extended by backfills of ``warehouse``, or an empty dict if there are none."""
    fields = {}
    for path in _list_added_key_files(spark, warehouse):
        for name, keys in json.loads(filesystem.read_text(spark, path)).items():
            field = fields.get(name, FIELDS[name])
            fields[name] = field.extended(
                *(key for key in keys if key not in field.keys)
            )
    return fields


def add_payment_keys(
    spark: SparkSession, warehouse: str, **keys_by_field: Sequence[str]
) -> dict[str, Field]:
    """Persist fallback keys per field, tried after all existing keys, and return :func:`payment_fields`."""
    validated_keys = {
        name: FIELDS[name].extended(*new_keys).keys
        for name, new_keys in keys_by_field.items()
    }
    path_prefix = (
        f"{warehouse}/_added_keys/{len(_list_added_key_files(spark, warehouse)):06}"
    )
    filesystem.write_text(spark, f"{path_prefix}.draft", json.dumps(validated_keys))
    filesystem.move(spark, f"{path_prefix}.draft", f"{path_prefix}.json")
    return payment_fields(spark, warehouse)


def _list_added_key_files(spark: SparkSession, warehouse: str) -> list[str]:
    return sorted(filesystem.glob_paths(spark, f"{warehouse}/_added_keys/*.json"))
