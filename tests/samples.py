"""Builders for small test inputs. All names, IDs and malformed responses are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tracklode.sources.schemas import EXPORTED, TableSpec

# Sentinel for a missing JSON key, as opposed to a key with a null value.
ABSENT = object()

RUN_TS = datetime(2024, 1, 1, 6)
RUN_DATE = RUN_TS.date()

_NOT_EXPORTED = {
    "tracks": [
        "track_name_clean",
        "artist_name_clean",
        "artist_genres",
        "release_date",
    ],
    "playlist_tracks": ["playlist_name", "is_removed"],
    "popularity_readings": ["playlist_count"],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(spec: TableSpec, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.types, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}),
    )


def create_df(spark: SparkSession, schema: TableSpec | str, rows: list) -> DataFrame:
    spec = schema if isinstance(schema, TableSpec) else TableSpec("sample", schema)
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.columns)


def write_export(folder: Path, **tables: list) -> Path:
    """Write the given rows as one Parquet file per exported table. Omitted tables are written empty."""
    for name, spec in EXPORTED.items():
        arrow_table = create_arrow_table(spec, tables.get(name, [])).drop_columns(
            _NOT_EXPORTED.get(name, [])
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return folder


def _drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def make_hit(playlist_id: object, **fields: object) -> dict:
    defaults = {
        "name": "A list",
        "owner": {"display_name": "Someone"},
        "followers": {"total": 5},
        "tracks": {"total": 2},
    }
    return _drop_absent_fields({"id": playlist_id, **defaults, **fields})


def item(track_id: object, **fields: object) -> dict:
    defaults = {
        "name": "A song",
        "duration_ms": 200_000,
        "popularity": 50,
        "artists": [{"name": "A"}],
        "album": {},
    }
    return {"track": _drop_absent_fields({"id": track_id, **defaults, **fields})}


def make_search_page(
    hits: list | str | None, rank: int = 0, query: str = "gym", run: datetime = RUN_TS
) -> tuple:
    return (
        run,
        query,
        rank,
        json.dumps({"playlists": {"items": hits}}) if isinstance(hits, list) else hits,
    )


def make_track_page(
    playlist_id: str, items: list | str | None, offset: int = 0, run: datetime = RUN_TS
) -> tuple:
    return (
        run,
        playlist_id,
        offset,
        json.dumps({"items": items}) if isinstance(items, list) else items,
    )


def make_track(track_id: str, **fields: object) -> dict:
    return {
        "track_id": track_id,
        "first_seen_at": RUN_TS,
        "last_updated_at": RUN_TS,
        **fields,
    }


def make_entries(
    playlists: dict[str, list[str]], snapshot_date: date = RUN_DATE
) -> list[dict]:
    """Build playlist entries for one snapshot date from a mapping of playlist ID to ordered track IDs."""
    return [
        {
            "playlist_id": playlist_id,
            "track_id": track_id,
            "snapshot_date": snapshot_date,
            "position": position,
            "ingested_at": RUN_TS,
        }
        for playlist_id, track_ids in playlists.items()
        for position, track_id in enumerate(track_ids)
    ]
