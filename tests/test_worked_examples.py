"""Test jobs against hand-calculated or brute-force results, independently of their reference SQL.

Most tests share one synthetic store with snapshots on three dates:

    playlist  day 1              day 2           day 3
    p1        gym: t1 t2         gym: t1 ghost   yoga: t1 t2
    p2        HIIT: t1 t3                        HIIT: (no entries)
    p3        (no category): t4
    p4                           (no row): t2

    track  artist  seconds  popularity  explicit  year
    t1     A       100      80          true      2025
    t2     A       400      0           false     2022
    t3     B       200                  true      2023
    t4                                                    (all null)
    t5     B       300      40          true      2026    (in no playlist)

'ghost' has no matching row in the tracks table.
"""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations, product
from math import prod
from statistics import mean

import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    ABSENT,
    RUN_TS,
    make_entries,
    make_hit,
    item,
    make_search_page,
    make_track,
    make_track_page,
    write_export,
)
from tracklode.plans import jobs

D1 = date(2024, 1, 1)
D2 = date(2024, 1, 3)
D3 = date(2024, 1, 10)
LATER = datetime(2024, 1, 2, 6)
LATEST = datetime(2024, 1, 20, 6)


def make_detailed_track(
    track_id,
    name,
    artist,
    duration_seconds,
    popularity,
    explicit,
    release_year,
    **fields,
) -> dict:
    attributes = {
        "duration_ms": duration_seconds * 1000,
        "popularity": popularity,
        "explicit": explicit,
        "release_year": release_year,
    }
    return make_track(
        track_id,
        track_name=name,
        artist_name=artist,
        artist_id=artist.lower(),
        **attributes,
        **fields,
    )


def make_snapshot(
    playlist_id, snapshot_date, category, follower_count, total_tracks
) -> dict:
    identifiers = {
        "playlist_id": playlist_id,
        "snapshot_date": snapshot_date,
        "playlist_name": f"{playlist_id} {snapshot_date.day}",
    }
    metrics = {"follower_count": follower_count, "total_tracks": total_tracks}
    return (
        identifiers
        | metrics
        | {"category": category, "owner": "", "ingested_at": RUN_TS}
    )


LANDED_ITEMS = [
    item("t1", popularity=7),
    item("t1"),
    None,
    item("t6", duration_ms=29_999, album={"release_date": "0000"}),
    item("t7", duration_ms=600_000, popularity=ABSENT),
]

TABLES = {
    "tracks": [
        make_detailed_track(
            "t1", "Run!", "A", 100, 80, True, 2025, album_id="x", album_name="First"
        ),
        make_detailed_track(
            "t2",
            " run",
            "A",
            400,
            0,
            False,
            2022,
            album_id="x",
            album_name="Tied, with the greater id",
        ),
        make_detailed_track("t3", "Rún", "B", 200, None, True, 2023, album_name=""),
        make_track("t4"),
        make_detailed_track(
            "t5",
            "Run",
            "B",
            300,
            40,
            True,
            2026,
            album_id="y",
            album_name="Y",
            first_seen_at=LATER,
        ),
    ],
    "playlists": [
        make_snapshot("p1", D1, "gym", 10, 4),
        make_snapshot("p1", D2, "gym", None, 1),
        make_snapshot("p1", D3, "yoga", 28, 2),
        make_snapshot("p2", D1, "HIIT", 0, 2),
        make_snapshot("p2", D3, "HIIT", 9, 6),
        make_snapshot("p3", D1, None, 1, None),
    ],
    "playlist_tracks": [
        *make_entries({"p1": ["t1", "t2"], "p2": ["t1", "t3"], "p3": ["t4"]}, D1),
        *make_entries({"p1": ["t1", "ghost"], "p4": ["t2"]}, D2),
        *make_entries({"p1": ["t1", "t2"]}, D3),
    ],
    "track_sources": [
        ("t1", "playlist", "p1", "Stored", LATER),
        ("t1", "album", "x", None, RUN_TS),
        ("t1", "album", "z", None, RUN_TS),
    ],
    "popularity_readings": [
        ("t1", D1, 50),
        ("t1", D2, None),
        ("t1", D3, 47),
        ("t2", D2, 10),
        ("t5", D2, 1),
    ],
    "artist_details": [
        {"artist_id": "a", "genres": "older", "popularity": 99, "fetched_at": RUN_TS},
        {"artist_id": "a", "genres": None, "popularity": 98, "fetched_at": LATER},
        {
            "artist_id": "a",
            "genres": "Pop, rock,,pop",
            "popularity": 70,
            "follower_count": 99_999,
            "fetched_at": LATER,
        },
        {"artist_id": None, "genres": "nobody's", "fetched_at": RUN_TS},
    ],
    "album_details": [
        {
            "album_id": "x",
            "release_date": "2013-05",
            "label": "Newer",
            "fetched_at": LATER,
        },
        {
            "album_id": "x",
            "release_date": "2020",
            "label": "Older",
            "fetched_at": RUN_TS,
        },
        {"album_id": "y", "release_date": "2023-02-29", "fetched_at": RUN_TS},
    ],
    "search_pages": [
        make_search_page(
            [
                make_hit("p1"),
                None,
                make_hit("p1"),
                make_hit("p2"),
                make_hit("p5"),
                make_hit("p6", owner=None),
            ],
            0,
            "gym",
            LATEST,
        ),
        make_search_page("<html>", 1, "yoga", LATEST),
    ],
    "track_pages": [
        make_track_page("p1", LANDED_ITEMS, run=LATEST),
        make_track_page("p1", LANDED_ITEMS, run=LATEST),
        make_track_page("p2", "cut off {", run=LATEST),
        make_track_page("p3", [item("t9")], offset=100, run=LATER),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return str(write_export(tmp_path_factory.mktemp("example"), **TABLES))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on only the given tables."""
    return lambda job_name, **tables: jobs()[job_name](
        spark, str(write_export(tmp_path, **tables))
    )


def test_top_artist_reach_does_not_exceed_limit_on_ties(spark, example):
    assert_rows_equal(
        jobs()["top_artist_reach"](spark, example, count=2), [(2, 4, 5, 80.0)]
    )


def test_cube_matches_brute_force_grouping_sets(spark, example):
    t1 = (2025, True, "t1", 100_000, 80)
    t2 = (2022, False, "t2", 400_000, 0)
    facts = [
        ("gym", *t1),
        ("gym", *t1),
        ("gym", *t2),
        ("yoga", *t1),
        ("yoga", *t2),
        ("HIIT", *t1),
    ]
    facts += [
        ("HIIT", 2023, True, "t3", 200_000, None),
        (None, None, None, "t4", None, None),
    ]
    groups = {}
    for (grouping_id, rollup_flags), fact in product(
        enumerate(product([False, True], repeat=3)), facts
    ):
        group_key = grouping_id, *(
            None if is_rolled_up else value
            for is_rolled_up, value in zip(rollup_flags, fact)
        )
        groups.setdefault(group_key, []).append(fact[3:])
    expected = []
    for group_key, group_rows in groups.items():
        track_ids, *measures = zip(*group_rows)
        non_null_measures = (
            [float(value) for value in values if value is not None]
            for values in measures
        )
        expected.append(
            (
                *group_key,
                len(track_ids),
                len(set(track_ids)),
                *(mean(values) if values else None for values in non_null_measures),
            )
        )
    assert_rows_equal(jobs()["category_release_cube"](spark, example), expected)


def test_pacing_matches_pairwise_call_comparison(run):
    rng = random.Random(0)
    timestamps = [datetime(2024, 1, 1, 23, 59, 40)]
    for gap in rng.choices(
        [0, 149_999, 150_000, 15_000_000, 29_999_999, 30_000_000, 3_570_000_000], k=300
    ):
        timestamps.append(timestamps[-1] + timedelta(microseconds=gap))
    statuses = [200, 429, None]
    calls = [
        {"call_id": i, "called_at": called_at, "status_code": rng.choice(statuses)}
        for i, called_at in enumerate(timestamps)
    ]
    metrics_by_hour = {}
    for call, previous_ts in zip(calls, [datetime.min, *timestamps]):
        called_at = call["called_at"]
        too_soon = called_at - previous_ts < timedelta(milliseconds=150)
        calls_in_window = sum(
            called_at - timedelta(seconds=30) < ts <= called_at for ts in timestamps
        )
        hour = called_at.replace(minute=0, second=0, microsecond=0)
        metrics_by_hour.setdefault(hour, []).append(
            (too_soon, too_soon and call["status_code"] == 429, calls_in_window)
        )
    columns_by_hour = {
        hour: list(zip(*metrics)) for hour, metrics in metrics_by_hour.items()
    }
    expected = [
        (
            hour,
            len(too_soon_flags),
            sum(too_soon_flags),
            sum(throttled_flags),
            max(window_counts),
        )
        for hour, (
            too_soon_flags,
            throttled_flags,
            window_counts,
        ) in columns_by_hour.items()
    ]
    assert_rows_equal(run("api_call_pacing", api_call_log=calls[::-1]), expected)


def test_centrality_matches_twenty_pagerank_iterations(spark, example):
    edges = {
        (entry["playlist_id"], entry["track_id"]) for entry in TABLES["playlist_tracks"]
    }
    edges |= {edge[::-1] for edge in edges}
    degree = Counter(node for node, _ in edges)
    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(20):
        scores = {
            node: 0.15 / len(degree)
            + 0.85 * sum(scores[dst] / degree[dst] for src, dst in edges if src == node)
            for node in degree
        }
    expected = [
        (node, degree[node], score)
        for node, score in scores.items()
        if not node.startswith("p")
    ]
    assert_rows_equal(jobs()["track_centrality"](spark, example), expected)


def test_frequent_itemsets_match_brute_force_on_large_distinct_playlists(run):
    rng = random.Random(0)
    artists = [f"a{i:03d}" for i in range(120)]
    baskets = {f"p{i}": sorted(rng.sample(artists, 60)) for i in range(24)}
    counts = Counter(
        itemset
        for basket in baskets.values()
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    )
    expected = [
        (
            *(*itemset, None)[:3],
            count,
            count / 24,
            count / 24 / prod(counts[artist,] / 24 for artist in itemset),
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= 10
    ]
    tracks = [make_track(artist, artist_id=artist) for artist in artists] + [
        make_track("uncredited")
    ]
    entries = make_entries(baskets | {"empty basket": ["uncredited"]})
    assert any(row[2] for row in expected)
    assert_rows_equal(
        run("frequent_artist_sets", tracks=tracks, playlist_tracks=entries), expected
    )


def test_spike_must_deviate_from_previous_and_next_readings(run):
    series = {
        "up": [10, 25, None, 10],
        "short": [10, 24, 10],
        "down": [50, 0, 15],
        "step": [0, 50, 50],
    }
    readings = [
        (track_id, D1 + timedelta(days=day), popularity)
        for track_id, values in series.items()
        for day, popularity in enumerate(values)
    ]
    second_day = D1 + timedelta(days=1)
    expected = [("up", second_day, 25, 10, 10), ("down", second_day, 0, 50, 15)]
    assert_rows_equal(run("popularity_spikes", popularity_readings=readings), expected)


def test_artist_reach_deduplicates_playlists_at_similarity_threshold(run):
    playlists = {
        "original": "abcde",
        "four of five": "abcd",
        "three of four": "abc",
        "apart": "ez",
    }
    tracks = [
        make_track("a", artist_name="A"),
        make_track("e", artist_name="E"),
        make_track("z"),
    ]
    reach_df = run(
        "independent_artist_reach",
        tracks=tracks,
        playlist_tracks=make_entries(playlists),
    )
    assert_rows_equal(reach_df, [("A", 3, 2), ("E", 2, 2), (None, 1, 1)])
