import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_rows_equal, run_query
from tests.samples import make_entries, create_df, make_track
from tracklode.mining.communities import artist_communities
from tracklode.mining.network import compute_k_core
from tracklode.mining.recordings import track_versions
from tracklode.plans import discovery
from tracklode.sources.schemas import PLAYLIST_TRACKS, TRACKS


def test_versions_are_linked_to_earliest_unlabelled_release(spark):
    catalogue = {
        "original": ("Morning Runner", "Zoé", "ar1", 2015),
        "live": ("Morning Runner - Live", "Zoé", "ar1", 2014),
        "remix": ("MORNING RUNNER! (Club Mix)", "zoe", None, 2016),
        "edit": ("Morning Runner - 2019 Edit", "Unknown", "ar1", 2019),
        "undated": ("morning  runner", "Zoé", "ar1", 0),
        "accents": ("Mörning-Runner", "Zoé", "ar1", 2020),
        "typo": ("Morning Runer", "Zoé", "ar1", 2020),
        "sequel": ("Morning Runner, Pt. 2", "Zoé", "ar1", 2017),
        "next sequel": ("Morning Runner, Pt. 3", "Zoé", "ar1", 2018),
        "other artist": ("Morning Runner", "B", "ar2", 2010),
        "no artist": ("Morning Runner", "Unknown", None, 2010),
        "no artist either": ("Morning Runner", "Unknown", None, 2011),
        "no title": ("!!!", "Zoé", "ar1", 2010),
        "no title either": (None, "Zoé", "ar1", 2011),
    }
    fields = ("track_name", "artist_name", "artist_id", "release_year")
    tracks_df = create_df(
        spark,
        TRACKS,
        [
            make_track(track_id, **dict(zip(fields, values)))
            for track_id, values in catalogue.items()
        ],
    )
    expected_types = {
        "live": "live",
        "remix": "remix",
        "edit": "edit",
        "undated": "reissue",
        "accents": "respelling",
        "typo": "respelling",
    }
    assert_rows_equal(
        track_versions(tracks_df).select(
            "track_id", "version_type", "original_track_id", "song_tracks"
        ),
        [
            (track_id, version_type, "original", 7)
            for track_id, version_type in expected_types.items()
        ],
    )


@pytest.mark.parametrize("duration_ms", [None, 200_000])
def test_misspellings_are_linked_and_different_songs_are_not(spark, duration_ms):
    misspellings = {
        "Huricane": "Hurricane",
        "Wonderlnd": "Wonderland",
        "Golden Hour Agin": "Golden Hour Again",
    }
    distinct_titles = [
        "Summer Night",
        "Summer Light",
        "Summer Fight",
        "Summer Flight",
        "Broken Heart",
        "Broken Earth",
    ]
    distinct_titles += [
        "Part II",
        "Part III",
        "Long Trail",
        "Long Trial",
        "Trail Mix Up",
        "Trial By Fire",
    ]
    base_fields = {
        "artist_id": "ar1",
        "artist_name": "Zoé",
        "release_year": 2010,
        "duration_ms": duration_ms,
    }
    tracks = [
        make_track(title, track_name=title, **base_fields)
        for title in [*misspellings.values(), *distinct_titles]
    ]
    reissue_fields = base_fields | {"artist_name": "Zoey", "release_year": 2020}
    tracks += [
        make_track(title, track_name=title, **reissue_fields) for title in misspellings
    ]
    versions_df = track_versions(create_df(spark, TRACKS, tracks))
    assert_rows_equal(
        versions_df.select("track_id", "original_track_id"), list(misspellings.items())
    )
    assert all(0.5 <= row.score <= 1 for row in versions_df.collect())


def test_duration_and_catalogue_context_resolve_ambiguous_typos(spark):
    catalogue = [
        ("Silver Road", 200),
        ("Silvar Road", 201),
        ("Silver Moon", 100),
        ("Dinner", 200),
        ("Diner", 260),
    ]
    tracks = [
        make_track(
            f"t{i}", track_name=title, artist_name="A", duration_ms=1000 * seconds
        )
        for i, (title, seconds) in enumerate(catalogue)
    ]
    assert_rows_equal(
        track_versions(create_df(spark, TRACKS, tracks)).select(
            "track_id", "original_track_id"
        ),
        [("t1", "t0")],
    )


def test_original_track_is_never_listed_as_version(spark, export):
    versions = discovery.match_track_versions(spark, str(export)).collect()
    versions_per_original = Counter(row.original_track_id for row in versions)
    assert len({row.track_id for row in versions} - set(versions_per_original)) == len(
        versions
    )
    assert all(
        row.song_tracks == versions_per_original[row.original_track_id] + 1
        for row in versions
    )


def test_k_core_prunes_entire_chain(spark):
    cycle = {"r1": ["a", "b"], "r2": ["a", "b", "t0"]}
    chain = {f"p{i}": [f"t{i}", f"t{i + 1}"] for i in range(4)}
    core_df = compute_k_core(
        create_df(spark, PLAYLIST_TRACKS, make_entries(cycle | chain)), min_links=2
    )
    assert_rows_equal(
        core_df,
        [
            ("playlist", "r1", 2, 2),
            ("playlist", "r2", 2, 3),
            ("track", "a", 2, 2),
            ("track", "b", 2, 2),
        ],
    )


def test_recovers_planted_communities_despite_hub_artist_and_catch_all_playlist(spark):
    rng = random.Random(0)
    communities = [[f"{prefix}{i}" for i in range(25)] for prefix in "abcd"]
    all_artists = [artist for community in communities for artist in community]
    playlists = {
        f"p{n}": {"star", rng.choice(all_artists), *rng.sample(communities[n % 4], 8)}
        for n in range(160)
    }
    entries_df = create_df(
        spark, PLAYLIST_TRACKS, make_entries(playlists | {"everything": all_artists})
    )
    tracks_df = create_df(
        spark,
        TRACKS,
        [make_track(artist, artist_id=artist) for artist in [*all_artists, "star"]],
    )
    artists_by_community = defaultdict(set)
    for row in (
        artist_communities(entries_df, tracks_df)
        .filter("artist_id != 'star'")
        .collect()
    ):
        artists_by_community[row.community_id].add(row.artist_id)
    assert set(map(frozenset, artists_by_community.values())) == set(
        map(frozenset, communities)
    )


def test_communities_cover_all_playlisted_artists_and_align_with_playlists(
    spark, export, typical
):
    edges_sql = "SELECT DISTINCT playlist_id, artist_id FROM playlist_tracks JOIN tracks USING (track_id)"
    edges = run_query(export, f"{edges_sql} WHERE artist_id IS NOT NULL")
    members = discovery.artist_communities(spark, str(export)).collect()
    community_by_artist = {row.artist_id: row.community_id for row in members}
    playlists_per_artist = Counter(artist for _, artist in edges)
    assert sorted((row.artist_id, row.playlists) for row in members) == sorted(
        playlists_per_artist.items()
    )
    community_sizes = Counter(community_by_artist.values())
    assert all(
        row.community_size == community_sizes[row.community_id] for row in members
    )
    assert all(
        community_by_artist[community_id] == community_id
        for community_id in community_sizes
    )
    if export == typical:
        community_counts_by_playlist = defaultdict(Counter)
        for playlist, artist in edges:
            community_counts_by_playlist[playlist][community_by_artist[artist]] += 1
        dominant_community_edges = sum(
            max(counts.values()) for counts in community_counts_by_playlist.values()
        )
        assert dominant_community_edges > 2 * max(
            sum(community_counts_by_playlist.values(), Counter()).values()
        )
