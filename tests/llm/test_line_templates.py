"""Tests for boilerplate removal, using handwritten pages and a pure Python reference implementation."""

import re
from collections import Counter, defaultdict

from skyledger.llm.line_templates import drop_template_lines
from skyledger.llm.queries import documents_without_boilerplate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_documents,
    create_df,
    in_order,
    generate_text,
    read_rows,
)

NAMES = ["ada", "bo", "cy", "di", "ed", "flo"]


def tokenize_line(line):
    words = re.findall(r"\S+", line, re.ASCII)
    masked = ["<*>" if re.search("[0-9]", word) else word for word in words]
    return tuple(words if all(re.search("[0-9]", word) for word in words) else masked)


def reference_templates(patterns):
    """Map tokenized lines to templates, comparing all pairs with the same length and first two tokens."""
    groups = defaultdict(list)
    templates = {pattern: pattern for pattern in patterns}
    for pattern in patterns:
        groups[len(pattern), pattern[:2]].append(pattern)
    for (length, _), members in groups.items():
        max_wildcards = min(max(length - 2, 0) // 3, 3)
        bounds = [
            2 + (length - 2) * n // (max_wildcards + 1)
            for n in range(max_wildcards + 2)
        ]
        candidates = [
            pattern
            for pattern in members
            if max_wildcards
            and any(
                pattern[a:b] == other[a:b]
                for other in members
                if other != pattern
                for a, b in zip(bounds, bounds[1:])
            )
        ]
        support = Counter(
            indexed_token
            for pattern in candidates
            for indexed_token in enumerate(pattern)
        )
        for pattern in candidates:
            min_support = sorted(
                support[indexed_token] for indexed_token in enumerate(pattern)
            )[max_wildcards]
            templates[pattern] = tuple(
                "<*>" if support[n, token] < min_support else token
                for n, token in enumerate(pattern)
            )
    return templates


def test_boilerplate_removal_matches_reference_on_sample_documents(spark, sample_dir):
    docs = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    patterns = {
        line: tokenize_line(line) for text in docs.values() for line in text.split("\n")
    }
    templates = reference_templates(set(patterns.values()))
    doc_freq = Counter(
        t
        for text in set(docs.values())
        for t in {templates[patterns[line]] for line in text.split("\n")}
    )
    first_text = {
        templates[patterns[line]]: docs[n]
        for n in sorted(docs, reverse=True)
        for line in docs[n].split("\n")
    }
    expected = []
    for doc_id, text in docs.items():
        lines = text.split("\n")
        retained = [
            line
            for line in lines
            if not patterns[line] or doc_freq[templates[patterns[line]]] < 5
        ]
        retained = [
            line
            for line in retained
            if len(patterns[line]) < 8 or first_text[templates[patterns[line]]] == text
        ]
        expected.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    assert in_order(
        documents_without_boilerplate(spark, sample_dir).collect()
    ) == in_order(expected)
    assert any(n_dropped for *_, n_dropped in expected)


def test_drops_templates_with_variable_fields_and_keeps_other_lines(
    spark, no_broadcasts
):
    pages, cleaned = [], []
    for n, name in enumerate(NAMES):
        content = [
            generate_text(n),
            "",
            f"Thank you {name}",
            f"{n} {7 * n}",
            "seen in too few pages" if n < 4 else " ",
        ]
        boilerplate = [
            f"Posted by {name} in the forum {name[::-1]}s with no further comment",
            f"Page {n} of 12",
            "All  rights reserved\r" if n % 2 else "All rights reserved",
        ]
        pages.append(
            (n, "\n".join([boilerplate[0], *content, *boilerplate]), None, None)
        )
        cleaned.append((n, "\n".join(content), None, None))
    duplicates = [
        (100 + n, "one text\nunder many ids\none text", None, None) for n in range(20)
    ]
    boilerplate_only = (200, "Page 9 of 9", None, None)

    result_df = drop_template_lines(
        create_df(
            spark, [*pages, *duplicates, boilerplate_only, *EDGE_CASE_ROWS]
        ).selectExpr("*", "'x' AS n_lines")
    )
    assert collect_documents(result_df) == in_order(
        [*cleaned, *duplicates, (200, "", None, None), *EDGE_CASE_ROWS]
    )
    counts = {
        row.doc_id: (row.n_lines, row.n_dropped)
        for row in result_df.drop("text").collect()
    }
    assert [counts[doc_id] for doc_id in (0, 200, 1001, 1002)] == [
        (9, 4),
        (1, 1),
        (0, 0),
        (1, 0),
    ]


def test_infrequent_long_line_is_kept_only_in_first_text(spark):
    notice = "please subscribe to our letter for more news"
    passage = generate_text("passage", 25)
    footer = "this footer is in enough texts to go everywhere"
    pages = [
        (4, [notice, "four", footer], ["four"]),
        (2, [notice, "two", footer], [notice, "two"]),
        (9, [notice, "two", footer], [notice, "two"]),
        (3, [passage, notice, "three", footer], [passage, "three"]),
        (None, [notice, "nameless", footer], ["nameless"]),
        (5, ["five", passage, passage, footer], ["five"]),
    ]
    result_df = drop_template_lines(
        create_df(spark, [(doc_id, "\n".join(lines)) for doc_id, lines, _ in pages])
    )
    assert collect_documents(result_df) == in_order(
        (doc_id, "\n".join(expected), None, None) for doc_id, _, expected in pages
    )
