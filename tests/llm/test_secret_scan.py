"""Tests for secret scanning. All credentials and hosts in this file are fake."""

import hashlib
import random
import re

from skyledger.llm.queries import secret_spans
from skyledger.llm.secret_scan import ENDPOINT, SECRET, Rule, scan_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_df,
    in_order,
    read_rows,
    write_corpus,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp0Key/madeUp1Key+madeUp2KeyMadeUp3K"
STRONG_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_strong_findings(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(STRONG_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return *counts, ",".join(span[2] for span in spans)


def test_strong_findings_match_reference_regex_search(spark, sample_dir, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "😀",
        "AKIA",
        "0123456789AB",
        "abcdef012345",
        "x",
    ]
    rng = random.Random(8)
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(500)] + [
        f"{LONG_TEXT} {FAKE_ACCESS_KEY_ID}"
    ]
    rows = (
        [(-n, text) for n, text in enumerate(texts)]
        + [row[:2] for row in EDGE_CASE_ROWS]
        + [(7, FAKE_ACCESS_KEY_ID)] * 2
    )
    findings = secret_spans(spark, write_corpus(tmp_path, documents=rows)).collect()

    strong_spans = [
        ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in findings
    ]
    assert [row.base_sha256 for row in findings] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in strong_spans
    ]
    expected = [(doc_id, *reference_strong_findings(text)) for doc_id, text in rows]
    assert in_order(
        (*row[:4], spans) for row, spans in zip(findings, strong_spans)
    ) == in_order(expected)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    cases = {
        "token=made-up-word": "assign:0:18",
        "token=made-up-one": "",
        "😀 'API_KEY' : '0123456789abcdef'": "assign:3:31,hex:15:31",
        f"secret={FAKE_ACCESS_KEY_ID}": "assign:0:27,access:7:27",
    }
    findings = (
        secret_spans(spark, write_corpus(tmp_path, documents=enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]
    assert [(row.spans, row.base_sha256) for row in findings] == expected


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"😀 {FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        FAKE_SECRET_KEY: [],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        f"[one]\n{FAKE_ACCESS_KEY_ID}\n[two]\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 201}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        "user=ann; pwd=t0p!; Server=db.test:5432": [
            ("user", "ann"),
            ("password", "t0p!"),
            ("host", "db.test:5432"),
        ],
        "user=ann host=db.test at 192.0.2.1": [],
        "pwd=t0p! pwd=other": [],
        "192.0.2.1 ordered 1234567890123456": [("hex", "1234567890123456")],
        "see db://ann:pw@db.test/x": [
            ("url", "db://ann:pw@db.test/x"),
            ("url_user", "ann"),
            ("url_password", "pw"),
        ],
        "login: ann, password: 'long-enough-value'": [
            ("user", "ann"),
            ("assign", "password: 'long-enough-value"),
        ],
    }
    texts = list(cases)
    for doc_id, spans in scan_secrets(create_df(spark, enumerate(texts))).collect():
        assert [
            (span.kind, texts[doc_id][span.start : span.end]) for span in spans
        ] == cases[texts[doc_id]]


def test_matches_link_within_long_section_but_not_across_sections(spark):
    options = "retries = 3\n" * 500
    text = f"[db]\nuser=ann\nhost=db.test\n{options}pwd=t0p!\n[other]\npwd=alone"
    spans = scan_secrets(create_df(spark, [(1, text)])).first().spans
    assert [text[span.start : span.end] for span in spans] == ["ann", "db.test", "t0p!"]


def test_explicit_reach_is_inclusive_max_distance(spark):
    docs_df = create_df(
        spark,
        [
            (gap, f"{FAKE_ACCESS_KEY_ID}{' ' * gap}{FAKE_SECRET_KEY}")
            for gap in (200, 201)
        ],
    )
    kinds_by_gap = {
        gap: [span.kind for span in spans]
        for gap, spans in scan_secrets(docs_df, reach=200).collect()
    }
    assert kinds_by_gap == {200: ["access", "key"], 201: ["access"]}


def test_matches_do_not_link_across_rows_with_duplicate_ids(spark):
    findings = scan_secrets(
        create_df(spark, [(1, "user=ann user=bob"), (1, "pwd=t0p! pwd=t0p!")])
    ).collect()
    assert [row.spans for row in findings] == [[], []]


def test_interval_join_matches_brute_force(spark, no_broadcasts):
    rng = random.Random(9)
    rules = [Rule("s", SECRET, "s+"), Rule("e", ENDPOINT, "e+")]
    texts = [
        "".join(rng.choice("se....") * rng.choice([1, 1, 2, 14]) for _ in range(300))
        for _ in range(20)
    ]
    for doc_id, spans in scan_secrets(
        create_df(spark, enumerate(texts)), reach=5, rules=rules
    ).collect():
        candidates = [
            (match[0][0], *match.span())
            for match in re.finditer("s+|e+", texts[doc_id])
        ]
        expected = [
            a
            for a in candidates
            if any(
                a[0] != b[0] and b[1] - a[2] <= 5 and a[1] - b[2] <= 5
                for b in candidates
            )
        ]
        assert [(span.kind, span.start, span.end) for span in spans] == expected


def test_many_matches_in_one_scope_do_not_cause_join_explosion(spark):
    findings_df = scan_secrets(create_df(spark, [(1, "user=ann pwd=t0p! " * 30_000)]))
    assert findings_df.selectExpr("size(spans)").first()[0] == 60_000
