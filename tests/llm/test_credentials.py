"""Tests for secret scanning. All keys, passwords, usernames and hosts are synthetic."""

import hashlib
import random
import re

from tests.compare import assert_rows_equal, run_query, rows
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tracklode.llm import credentials, jobs

ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
HIGH_ENTROPY_TOKEN = "q8Zr2LmV0xTn5BcY7wKd3HsJ9fGa1PeU6iOo4RtN"
HEX_TOKEN = "0123456789abcdef" * 2


def reference_strong_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            (*match.span(), "assign")
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ),
        *(
            (*match.span(), "access")
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            (*match.span(), "hex")
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return [
        f"{kind}:{start}:{end}"
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


def scan_texts(
    spark, texts: list[str], max_distance: int = credentials.MAX_MATCH_DISTANCE
) -> list[list[tuple[str, str]]]:
    spans_by_id = dict(
        credentials.scan_secrets(
            create_documents_df(spark, list(enumerate(texts))), max_distance
        ).collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in spans_by_id[doc_id]]
        for doc_id, text in enumerate(texts)
    ]


def test_weak_matches_require_complementary_match_in_scope(spark):
    expected = {
        f"alone {HIGH_ENTROPY_TOKEN}": [],
        f"🙂 {ACCESS_KEY_ID}\n{HIGH_ENTROPY_TOKEN}": [
            ("access", ACCESS_KEY_ID),
            ("opaque", HIGH_ENTROPY_TOKEN),
        ],
        f"{ACCESS_KEY_ID}\n \n{HIGH_ENTROPY_TOKEN}": [("access", ACCESS_KEY_ID)],
        f"{ACCESS_KEY_ID}{' ' * 200}{HIGH_ENTROPY_TOKEN}": [
            ("access", ACCESS_KEY_ID),
            ("opaque", HIGH_ENTROPY_TOKEN),
        ],
        f"{ACCESS_KEY_ID}{' ' * 201}{HIGH_ENTROPY_TOKEN}": [("access", ACCESS_KEY_ID)],
        "user=sam host=db.example.org": [],
        f"{HEX_TOKEN} {HIGH_ENTROPY_TOKEN}": [("hex", HEX_TOKEN)],
        "Server=db.example.org;Uid=sam;Pwd=x1": [
            ("endpoint", "db.example.org"),
            ("user", "sam"),
            ("passphrase", "x1"),
        ],
        "[one]\nuser=sam\n[two]\npwd=x1": [],
        "user=sam pwd=${FROM_VAULT}": [],
        "mysql://sam:pw@db.example:33/x": [
            ("user", "sam"),
            ("passphrase", "pw"),
            ("endpoint", "db.example:33"),
        ],
        f"https://api.example token={HEX_TOKEN}": [
            ("endpoint", "api.example"),
            ("assign", f"token={HEX_TOKEN}"),
            ("hex", HEX_TOKEN),
        ],
        f"https://www.example.org/{HIGH_ENTROPY_TOKEN}": [],
    }
    assert scan_texts(spark, list(expected)) == list(expected.values())


def test_interval_join_matches_brute_force_comparison(spark):
    rng, max_distance = random.Random(0), 9
    fragments = [
        "user=u ",
        "pwd=p ",
        "pwd=" + "p" * 19 + " ",
        "host=h ",
        "\n\n",
        *(" " * gap for gap in range(1, 6)),
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    kinds = {"user": "user", "pwd": "passphrase", "host": "endpoint"}

    def is_credential_pair(text: str, a: re.Match, b: re.Match) -> bool:
        gap_text = text[min(a.end(2), b.end(2)) : max(a.start(2), b.start(2))]
        return (
            (a[1] == "pwd") != (b[1] == "pwd")
            and len(gap_text) <= max_distance
            and not re.search(r"\n *\n", gap_text)
        )

    def scan_brute_force(text: str) -> list[tuple[str, str]]:
        matches = list(re.finditer(r"(\w+)=(\w+)", text))
        return [
            (kinds[a[1]], a[2])
            for a in matches
            if any(is_credential_pair(text, a, b) for b in matches)
        ]

    assert scan_texts(spark, texts, max_distance) == list(map(scan_brute_force, texts))


def test_many_matches_in_one_scope_do_not_cause_join_explosion(spark):
    assert len(scan_texts(spark, ["user=u pwd=p " * 20_000])[0]) == 40_000


def test_matches_are_not_paired_across_rows_with_same_id(spark):
    docs = make_edge_case_documents() + [
        (None, "user=sam", "a"),
        (None, "pwd=x1", "a"),
        (9, "user=sam", "a"),
        (9, "pwd=x1", "a"),
    ]
    assert_rows_equal(
        credentials.scan_secrets(create_documents_df(spark, docs)),
        [(doc_id, []) for doc_id, _, _ in docs],
    )


def test_secret_findings_job_counts_and_hashes_strong_spans(spark, typical, tmp_path):
    edge_cases = [
        "PassWord : 'abcdef",
        "token=abcde",
        "toKen=abcdef ſecret=abcdef",
        "token=token=a",
        ACCESS_KEY_ID[:-1],
        HEX_TOKEN[:23],
    ]
    edge_cases += [
        f"é🙂 x{ACCESS_KEY_ID}{HEX_TOKEN[:24]}",
        f'api_key":"{HEX_TOKEN}"',
        None,
    ]
    docs = run_query(typical, "SELECT doc_id, text FROM documents") + [
        (-1, text) for text in edge_cases
    ]
    create_documents_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in docs:
        spans = reference_strong_spans(text or "")
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                ",".join(spans),
            )
        )
    assert_rows_equal(jobs.secret_findings(spark, tmp_path), expected)


def test_scan_secrets_handles_empty_input(spark):
    assert rows(credentials.scan_secrets(create_documents_df(spark, []))) == []
