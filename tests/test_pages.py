import json

import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    ABSENT,
    create_df,
    make_hit,
    item,
    make_search_page,
    make_track_page,
)
from tracklode.ingest import hits, items
from tracklode.ingest.rules import LoadRules
from tracklode.sources.schemas import SEARCH_PAGES, TRACK_PAGES


def test_missing_keys_use_defaults_and_json_nulls_are_preserved(spark):
    search_hits = [
        make_hit("absent", name=ABSENT, owner=ABSENT, followers={}, tracks=ABSENT),
        make_hit(
            "null",
            name=None,
            owner={"display_name": None},
            followers={"total": None},
            tracks={"total": None},
        ),
    ]
    valid_df = hits.get_valid_hits(
        create_df(spark, SEARCH_PAGES, [make_search_page(search_hits)])
    )
    assert_rows_equal(
        valid_df.select("playlist_id", *hits.PLAYLIST_FIELDS),
        [
            ("absent", "Unknown", "Unknown", 0, 0, "gym"),
            ("null", None, None, None, None, "gym"),
        ],
    )


def test_invalid_hits_are_dropped_without_shifting_positions(spark):
    invalid_hits = [
        None,
        make_hit(None),
        make_hit(""),
        make_hit(ABSENT),
        make_hit("a", owner=None),
        make_hit("b", followers=None),
        make_hit("c", tracks=None),
    ]
    page = make_search_page([make_hit("first"), *invalid_hits, make_hit("last")])
    valid_df = hits.get_valid_hits(create_df(spark, SEARCH_PAGES, [page, page]))
    assert_rows_equal(
        valid_df.select("playlist_id", "result_pos"), [("first", 0), ("last", 8)]
    )


def test_fetch_list_ranks_by_first_hit_and_uses_last_hit_attributes(spark):
    rules = LoadRules(hits_per_phrase=3, playlists_per_run=2)
    pages = [
        make_search_page([None, make_hit("b"), make_hit("a"), make_hit("beyond")]),
        make_search_page([make_hit("c"), make_hit("b")], 1, "yoga"),
    ]
    fetch_list_df = hits.build_fetch_list(
        hits.get_valid_hits(create_df(spark, SEARCH_PAGES, pages), rules), rules
    )
    assert_rows_equal(
        fetch_list_df.select("playlist_id", "fetch_rank", "category", "hit_count"),
        [("b", 1, "yoga", 2), ("a", 2, "gym", 1)],
    )


def test_item_defaults(spark):
    page_items = [
        item("absent", artists=ABSENT, album=ABSENT, popularity=ABSENT),
        item("no artists", artists=None),
        item("empty artists", artists=[]),
        item("nameless artist", artists=[{}, {"name": "B"}]),
        item(
            "nulls",
            name=None,
            artists=[{"name": None}],
            album={"name": None},
            popularity=None,
            explicit=None,
        ),
        item(
            "full",
            artists=[{"name": "A"}, None],
            album={"name": "LP", "release_date": "2013-13-45"},
            explicit=True,
        ),
    ]
    valid_df = items.get_valid_items(
        create_df(spark, TRACK_PAGES, [make_track_page("p", page_items)]),
        items.TRACK_FIELDS,
    )
    default_values = ("A song", "Unknown", "Unknown", None, 200_000)
    assert_rows_equal(
        valid_df.select("track_id", *items.TRACK_FIELDS),
        [
            ("absent", *default_values, 0, False),
            *(
                (track_id, *default_values, 50, False)
                for track_id in ("no artists", "empty artists", "nameless artist")
            ),
            ("nulls", None, None, None, None, 200_000, None, None),
            ("full", "A song", "A", "LP", 2013, 200_000, 50, True),
        ],
    )


def test_invalid_items_are_dropped_without_shifting_positions(spark):
    invalid_items = [
        None,
        {"track": None},
        *(item(track_id) for track_id in (None, "", ABSENT)),
        *(
            item("t", duration_ms=duration)
            for duration in (29_999, 600_001, None, ABSENT)
        ),
        item("t", name=ABSENT),
        item("t", album=None),
        item("t", artists=[None]),
    ]
    page_items = [
        item("shortest", duration_ms=30_000),
        *invalid_items,
        item("longest", duration_ms=600_000),
    ]
    valid_df = items.get_valid_items(
        create_df(spark, TRACK_PAGES, [make_track_page("p", page_items)])
    )
    assert_rows_equal(
        valid_df.select("track_id", "item_pos"), [("shortest", 0), ("longest", 13)]
    )


def test_malformed_json_drops_page_but_type_mismatch_drops_only_item(spark):
    # Intentionally malformed responses: truncated at every position, or containing invalid tokens.
    valid_body = make_track_page("p", [item("a"), item("b")])[-1]
    malformed_bodies = [valid_body[:length] for length in range(len(valid_body))]
    malformed_bodies += [
        valid_body.replace('"b"', "oops"),
        valid_body.replace("50", "50 50"),
        valid_body.replace('"', "'"),
        f"[{valid_body}]",
    ]
    pages = [make_track_page(f"p{i}", body) for i, body in enumerate(malformed_bodies)]
    pages.append(
        make_track_page(
            "mistyped",
            [item("a", duration_ms="long"), 7, item("b", duration_ms=2**40), item("c")],
        )
    )
    assert_rows_equal(
        items.get_valid_items(create_df(spark, TRACK_PAGES, pages)).select(
            "playlist_id", "track_id"
        ),
        [("mistyped", "c")],
    )


@pytest.mark.parametrize("size", [100, 20])
def test_fetch_ends_at_first_partial_unparseable_or_missing_page(spark, size):
    cases = {
        "empty end": ({0: size, 1: size, 2: 0}, ("complete", 2 * size, 3, 2 * size, 0)),
        "short": ({0: size, 1: 4, 2: size}, ("complete", size, 2, size + 4, 1)),
        "unreadable": ({0: size, 1: None, 2: size}, ("failed", size, 1, size, 2)),
        "hole": ({0: size, 2: 4}, ("missing_page", size, 1, size, 1)),
        "no start": ({1: 4}, ("missing_page", 0, 0, 0, 1)),
        "off the grid": ({-1: 4, 0: size, 0.5: 4}, ("missing_page", size, 1, size, 2)),
    }
    pages = [
        make_track_page(
            name,
            None if item_count is None else [item("t")] * item_count,
            int(page_index * size),
        )
        for name, (item_counts, _) in cases.items()
        for page_index, item_count in item_counts.items()
    ]
    status_df = items.compute_fetch_status(
        create_df(spark, TRACK_PAGES, pages * 2), LoadRules(page_size=size)
    )
    assert_rows_equal(
        status_df.drop("run_ts"),
        [(name, *expected) for name, (_, expected) in cases.items()],
    )


def test_page_parsing_rejects_trailing_text_and_accepts_duplicate_keys(spark):
    # Intentionally malformed responses.
    valid_body = json.dumps(
        {"items": [item("t1"), item("t2", album={"name": "Twice"})]}
    )
    duplicate_key_body = valid_body.replace(
        '"name": "Twice"', '"name": "Once", "name": "Twice"'
    )
    wrong_type_body = valid_body.replace("200000", '"long"', 1)
    failed_bodies = [
        valid_body + "<html>502</html>",
        valid_body + valid_body,
        valid_body + "}",
        wrong_type_body + "x",
    ]
    complete_bodies = [
        f" {valid_body}\r\n",
        duplicate_key_body,
        duplicate_key_body.replace("200000", '"long"', 1),
    ]
    pages_df = create_df(
        spark,
        TRACK_PAGES,
        [make_track_page(body, body) for body in failed_bodies + complete_bodies],
    )
    expected = [(body, "failed") for body in failed_bodies] + [
        (body, "complete") for body in complete_bodies
    ]
    assert_rows_equal(
        items.compute_fetch_status(pages_df).select("playlist_id", "status"), expected
    )
    albums_df = (
        items.get_valid_items(pages_df, ["album_name"])
        .filter("track_id = 't2'")
        .select("album_name")
    )
    assert_rows_equal(albums_df, [("Twice",)] * 3)
