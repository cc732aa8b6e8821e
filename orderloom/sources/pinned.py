"""Validate that persisted state is reused only with the settings it was built with."""

import json
from collections.abc import Collection
from dataclasses import fields

from pyspark.sql import SparkSession

from orderloom.settings import Settings
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.literals import create_literal_df

_SCHEMA = "name string, value string"


def pin_settings(
    spark: SparkSession, path: str, settings: Settings, ignore: Collection[str] = ()
) -> None:
    """Persist ``settings`` under ``path`` on the first run, and check they match on later runs.

    Raises:
        ValueError: The state was built with different settings, so resuming would be inconsistent.
    """
    names = [
        field.name
        for field in fields(settings)
        if field.compare and field.name not in ignore
    ]
    values = {name: getattr(settings, name) for name in names}
    values["valid_statuses"] = sorted(settings.valid_statuses)
    serialized = {
        name: json.dumps(value, default=str) for name, value in values.items()
    }
    settings_table = KeyedTable(spark, f"{path}/settings", _SCHEMA, ["name"])
    if settings_table.version is None:
        rows = ({"name": name, "value": value} for name, value in serialized.items())
        settings_table.replace(create_literal_df(spark, rows, _SCHEMA))
        return
    mismatches = [
        f"{name} was {value} and is now {serialized[name]}"
        for name, value in settings_table.read().collect()
        if name in serialized and json.loads(value) != json.loads(serialized[name])
    ]
    if mismatches:
        raise ValueError(
            f"{path} needs its own settings or a new folder: {'; '.join(mismatches)}"
        )
