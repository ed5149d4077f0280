"""Sort captured payloads before extraction: empty, cut off, repeated or new."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.payloads import has_whole_element, is_json
from pricelens.session import materialize, ship_library

#: Kinds of captures whose body is HTML or XML; all others hold JSON.
MARKUP_KINDS = ("cards", "id_cards", "navigation", "sitemap")


def _fault(kind: str | None, body: str | None) -> str | None:
    if not body or body.isspace():
        return "empty"
    return None if (has_whole_element if kind in MARKUP_KINDS else is_json)(body) else "broken"


def _without_bodies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names if name != "body"}
        faults = [_fault(k.as_py(), b.as_py()) for k, b in zip(batch.column("kind"), batch.column("body"))]
        yield pa.record_batch(columns | {"fault": pa.array(faults, pa.string())})


def triage_captures(captures: DataFrame) -> DataFrame:
    """The status of every capture: ``capture_id``, ``store``, ``kind``, ``status``, ``first_capture_id``.

    ``empty`` bodies have nothing but white space. ``broken`` ones are cut off
    or malformed: markup whose first element doesn't end, or text that isn't one
    JSON value. A ``repeat`` equals an earlier capture in every column but id
    and time, and ``first_capture_id`` names the earliest such capture. All
    others are ``new`` and name themselves. Bodies are compared by their
    SHA-256, so they are read once and never moved.
    """
    ship_library(captures.sparkSession)
    content = [c for c in captures.columns if c not in ("capture_id", "captured_at")]
    same = F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)
    rows = captures.select("capture_id", "store", "kind", "captured_at", same.alias("same"), "body")
    checked = materialize(rows.mapInArrow(
        _without_bodies, "capture_id long, store string, kind string, captured_at timestamp, same string, fault string"))
    firsts = checked.where("fault is null").groupBy("same").agg(
        F.min_by("capture_id", F.struct("captured_at", "capture_id")).alias("first_capture_id"))
    status = F.coalesce("fault", F.when(F.col("capture_id") == F.col("first_capture_id"), "new").otherwise("repeat"))
    return checked.join(firsts, "same", "left").select(
        "capture_id", "store", "kind", status.alias("status"), F.when(F.col("fault").isNull(), F.col("first_capture_id")).alias("first_capture_id"))


def quarantined(captures: DataFrame, triage: DataFrame) -> DataFrame:
    """The empty and broken captures, whole, with their status."""
    return captures.join(triage.where("status in ('empty', 'broken')").select("capture_id", "status"), "capture_id")
