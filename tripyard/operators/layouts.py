"""Combining the older and current trip file layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripyard.schema import TRIP_RECORD_SCHEMA, cast_like


def union_layouts(current: DataFrame, *older: DataFrame) -> DataFrame:
    """Union frames by column name, each cast to the current layout's types.

    Columns missing from a frame are null in its rows; extra columns (such
    as the older layout's ``sr_flag``) are kept after the current ones.
    ``current`` is first cast to the contract layout too, so the result's
    types never depend on which frame came first.
    """
    schema = cast_like(current, TRIP_RECORD_SCHEMA).schema
    out = cast_like(current, TRIP_RECORD_SCHEMA)
    for frame in older:
        out = out.unionByName(cast_like(frame, schema), allowMissingColumns=True)
    return out
