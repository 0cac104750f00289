"""Generate a small synthetic export consisting mostly of edge-case values, with many ties."""

import random
from datetime import date, datetime, timedelta

from tests.samples import ABSENT, make_hit, item, make_search_page, make_track_page

# 02:30 on 9 March 2025 falls in the DST gap of the test session's time zone.
_DAYS = [date(2025, 3, 1), date(2025, 3, 2), date(2025, 3, 8), date(2025, 3, 9)]
_RUNS = [
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 3, 9, 2, 30, 0, 2),
    datetime(2025, 3, 10),
    datetime(2025, 3, 10, 23, 59, 59, 999_999),
]
_TIMES = [datetime(2025, 3, 1), datetime(2025, 3, 2, 12), *_RUNS[:2]]

_PLAYLISTS = [f"p{i}{suffix}" for i in range(14) for suffix in ("", "x")] + [
    "P1",
    "p|1",
    "é",
    "🔥",
    "\uffee",
]
_TRACKS = [f"t{i}{suffix}" for i in range(24) for suffix in ("", "x")] + [
    "T1",
    "é",
    "🔥",
    "\uffee",
]
_TITLES = [
    "Run",
    "RUN!",
    " run ",
    "Run (Remix)",
    "Café",
    "Cafe\u0301",
    "ΟΔΟΣ",
    "İz",
    "a\u00a0b",
    "A\tB",
    "!!!",
    "",
    None,
]
_ARTISTS = ["A", "A", "A", "a", "B", "C", "Unknown", "🔥", "\uffee", "", None]
_CATEGORIES = ["gym", "gym", "HIIT", "hiit ", "yoga", "🔥", "\uffee", "", None]
_RELEASE_DATES = [
    "2024",
    "2024-02",
    "2024-02-29",
    "2023-02-29",
    "0000",
    "0001-01-01",
    "201",
    "2024\n",
    " 2024",
    "２０２４",
    "",
    None,
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"items": [{"track"',
    '{"items": null}',
    '{"items": {}}',
    '{"playlists": null}',
    "[]",
]
_INT32_MAX = 2**31 - 1


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every exported table, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_make_page_tables(rng),
        **_make_store_tables(rng),
        **_make_lookup_tables(rng),
        "api_call_log": _make_api_calls(rng),
    }


def _make_page_tables(rng: random.Random) -> dict[str, list]:
    def sample_value(default: object, *edge_cases: object) -> object:
        return (
            default if rng.random() < 0.85 else rng.choice([ABSENT, None, *edge_cases])
        )

    def make_random_hit() -> dict | None:
        fields = {
            "name": sample_value(rng.choice(_TITLES)),
            "description": sample_value('two\nlines, "quoted"', ""),
            "url": sample_value("https://music.example/list"),
            "owner": sample_value(
                {"id": "u1", "display_name": "Someone"}, {}, {"display_name": None}
            ),
            "followers": sample_value({"total": rng.randrange(9)}, {}, {"total": None}),
            "tracks": sample_value({"total": _INT32_MAX}, {}),
        }
        return (
            make_hit(sample_value(rng.choice([*_PLAYLISTS[:12], "new"]), ""), **fields)
            if rng.random() < 0.95
            else None
        )

    def make_random_item() -> dict | None:
        album = {
            "id": "al9",
            "name": rng.choice(_TITLES),
            "release_date": rng.choice(_RELEASE_DATES),
        }
        fields = {
            "name": sample_value(rng.choice(_TITLES)),
            "duration_ms": sample_value(
                rng.choice([30_000, 600_000]), 29_999, 600_001, 0
            ),
            "popularity": sample_value(rng.randrange(101)),
            "explicit": sample_value(True, False),
            "artists": sample_value(
                [{"id": "ar9", "name": rng.choice([*_ARTISTS, "New"])}, None],
                [],
                [{}],
                [None],
            ),
            "album": sample_value(album, {}),
            "track_number": sample_value(rng.randrange(9)),
            "is_local": sample_value(False),
            "external_ids": sample_value({"isrc": f"code{rng.randrange(9)}"}, {}),
        }
        timestamps = [
            "2025-03-09T02:30:00Z",
            "1970-01-01T00:00:00Z",
            "2025-02-30T00:00:00Z",
            "2025-03-09 02:30:00",
            None,
        ]
        entry_metadata = {
            "added_at": rng.choice(timestamps),
            "added_by": rng.choice([{"id": "u1"}, {}, None]),
        }
        track_id = sample_value(
            rng.choice([*_TRACKS[:20], *(f"new{i}" for i in range(20))]), ""
        )
        empty_items = [None, {}, {"track": None}]
        return (
            item(track_id, **fields) | entry_metadata
            if rng.random() < 0.95
            else rng.choice(empty_items)
        )

    def make_random_body(item_factory, sizes: list[int]) -> list | str | None:
        return (
            [item_factory() for _ in range(rng.choice(sizes))]
            if rng.random() < 0.85
            else rng.choice(_MALFORMED_BODIES)
        )

    search_pages = [
        make_search_page(
            make_random_body(make_random_hit, [0, 3, 6, 55]), rank, query, run_ts
        )
        for run_ts in _RUNS
        for rank, query in enumerate(["gym", "yoga", "gym", ""])
    ]
    track_pages = [
        make_track_page(
            playlist_id,
            make_random_body(make_random_item, [0, 7, 99, 100, 100]),
            offset,
            run_ts,
        )
        for run_ts in [*_RUNS, datetime(2025, 2, 1)]
        for playlist_id in [*_PLAYLISTS[:6], "new", "unlisted"]
        for offset in (-100, 0, 50, 100, 200)
        if rng.random() < (0.85 if offset in (0, 100) else 0.3)
    ]
    track_pages.append(make_track_page("p1", None, run=datetime(2025, 2, 2)))
    return {
        "search_pages": search_pages + search_pages[::3],
        "track_pages": track_pages + track_pages[::3],
    }


def _make_store_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    tracks = [
        {
            "track_id": track_id,
            "track_name": choice(_TITLES),
            "artist_id": choice(["ar1", "ar2", "ar3", "ar4", "ar5", "", None]),
            "artist_name": choice(_ARTISTS),
            "album_id": choice(["al1", "al2", "al3", "", None]),
            "album_name": choice(_TITLES),
            "release_year": choice([0, 2022, 2023, 2025, 2099, None]),
            "duration_ms": choice(
                [
                    0,
                    1,
                    65_535,
                    65_536,
                    200_000,
                    1_800_000,
                    1_800_000,
                    _INT32_MAX,
                    -1,
                    None,
                ]
            ),
            "popularity": choice([0, 15, 50, 100, None]),
            "explicit": choice([True, False, None]),
            "isrc": choice([f"code{rng.randrange(12)}", "", None]),
            "first_seen_at": choice(_TIMES),
            "last_updated_at": choice(_TIMES),
        }
        for track_id in _TRACKS[2:]
    ]
    playlists = [
        {
            "playlist_id": playlist_id,
            "snapshot_date": day,
            "playlist_name": choice(["Mix", "Mix", None]),
            "owner": choice(["Someone", "Someone", None]),
            "follower_count": choice([0, 5, 9, _INT32_MAX, None]),
            "category": (
                _CATEGORIES[i % len(_CATEGORIES)]
                if rng.random() < 0.8
                else choice(_CATEGORIES)
            ),
            "ingested_at": choice([*_TIMES, datetime(2026, 1, 1)]),
        }
        for i, playlist_id in enumerate([*_PLAYLISTS[1:], "empty"])
        for day in _DAYS
        if rng.random() < 0.8
    ]
    base_track_lists = [rng.sample(_TRACKS, size) for size in (1, 4, 5, 9, 10, 45)]
    entries = [
        {
            "playlist_id": playlist_id,
            "track_id": track_id,
            "snapshot_date": day,
            "position": choice([0, 1, 7, None]),
            "added_at": choice([*_TIMES, datetime(1970, 1, 1), None]),
            "added_by_id": choice(["u1", "u2", "", None]),
            "ingested_at": choice(_TIMES),
        }
        for i, playlist_id in enumerate(_PLAYLISTS)
        for day in _DAYS
        if rng.random() < 0.7
        for track_id in base_track_lists[i % len(base_track_lists)]
        if rng.random() < 0.9
    ]
    source_types = ["album", "playlist", "Playlist", "007", "a/b=c %+", "é🔥", ""]
    return {
        "tracks": tracks,
        "playlists": playlists,
        "playlist_tracks": entries,
        "track_sources": [
            (track_id, source_type, choice(_PLAYLISTS), choice(_TITLES), choice(_TIMES))
            for track_id in _TRACKS
            for source_type in rng.sample(source_types, rng.randrange(4))
        ],
        "popularity_readings": [
            (track_id, day, choice([0, 40, 100, None]))
            for track_id in _TRACKS
            for day in _DAYS
            if rng.random() < 0.5
        ],
    }


def _make_lookup_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice
    genres = ["pop", " Pop , pop,,ROCK", "rock,\tjazz", " , ", "", None]
    artists = [
        (
            choice(["ar1", "ar2", "ar3", "ar4", "other", "", None]),
            "A",
            choice(genres),
            choice([1, 2, None]),
            7,
            None,
            "url",
            timestamp,
        )
        for timestamp in rng.choices(_TIMES[:2], k=24)
    ]
    albums = [
        (
            choice(["al1", "al2", "other", "", None]),
            "LP",
            release_date,
            choice([9, None]),
            "Label",
            1,
            None,
            choice(_TIMES[:2]),
        )
        for release_date in _RELEASE_DATES * 2
    ]
    return {
        "artist_details": artists + artists[:3],
        "album_details": albums + albums[:3],
    }


def _make_api_calls(rng: random.Random) -> list[tuple]:
    gaps_us = [
        0,
        1,
        149_999,
        150_000,
        850_000,
        5_000_000,
        10_000_000,
        10_000_001,
        30_000_000,
    ]
    timestamps = []
    for start in (
        datetime(1969, 12, 31, 23, 58),
        datetime(2025, 3, 9, 1, 58),
        datetime(2025, 3, 9, 23, 58),
    ):
        timestamps.append(start)
        for gap_us in rng.choices(gaps_us, k=80):
            timestamps.append(timestamps[-1] + timedelta(microseconds=gap_us))
    call_ids = rng.sample(range(2**40, 2**40 + 999), len(timestamps))
    choice = rng.choice
    return [
        (
            call_id,
            choice(["/a", "/a", None]),
            "GET",
            choice([200, 429, 429, 500, None]),
            choice([0, 9, 30_000, None]),
            None,
            timestamp,
        )
        for call_id, timestamp in zip(call_ids, timestamps)
    ]
