"""Detection of secrets and their related credential parts.

Strong patterns are reported wherever they match. A username, a short password or a host is
harmless on its own, so it is only a weak candidate. It is reported if a join finds a complementary
part in the same scope: a secret for an identifier or endpoint, and vice versa. A scope is a range
of text that ends at a blank line or a ``[section]`` heading.
"""

import bisect
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skyledger.llm.rows import with_row_ids
from skyledger.llm.texts import text_bytes

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of credential part.

    The span is the last capture group of ``pattern``, or the full match if it has no groups.
    Matches are leftmost and non-overlapping. Spans shorter than ``min_length`` are dropped, as are
    weak spans already found by an earlier rule. A span can be linked only if it contains a match
    for every pattern in ``needs``. ``pattern`` is ASCII and must be valid in both ``re`` and RE2.
    If ``whole`` is set, a span that passes these checks is expanded to the full match.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    weak: bool = True
    needs: tuple[str, ...] = ()
    whole: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""

RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        min_length=12,
        weak=False,
        whole=True,
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]+", min_length=18, weak=False),
    Rule("hex", SECRET, r"[0-9a-f]{16,}", weak=False, needs=("[a-f]",)),
    Rule(
        "password",
        SECRET,
        rf"(?i:pass(?:word|wd|phrase)?|pwd|secret|token){_ASSIGNMENT_OPERATOR}([!#-&*+.-:<-Z^-z-]+)",
        4,
    ),
    Rule("key", SECRET, r"[A-Za-z0-9+/]{32,}={0,2}", needs=("[a-z]", "[A-Z]", "[0-9]")),
    Rule("url_password", SECRET, r"://[\w.%+-]+:([\w.%+!$*=~-]+)@"),
    Rule("url_user", IDENTIFIER, r"://([\w.%+-]+):[\w.%+!$*=~-]+@"),
    Rule(
        "user",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|account|(?:client|key|app)_?id){_ASSIGNMENT_OPERATOR}([\w.@-]+)",
        3,
    ),
    Rule("url", ENDPOINT, r"\b[a-z][a-z0-9+]{1,15}://[!#-&*-;=?-~]+"),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([\w.-]+(?::\d+)?)",
        3,
    ),
    Rule("address", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b"),
)

_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[^\]\n]+\][ \t\r]*(?:\n|\Z))")
_PARTS_SCHEMA = (
    "array<struct<start: int, rule: int, end: int, scope: int, links: boolean>>"
)


def scan_secrets(
    docs: DataFrame, reach: int | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans`` (``kind``, ``role``, ``weak``, ``start``, ``end``).

    Parts in the same scope are linked at any distance, unless ``reach`` caps the gap in characters.
    Offsets are in code points, ends are exclusive, and spans are ordered by start and then by rule.
    Secret values are never stored or shuffled. Null or empty text yields no spans. Rows are scanned
    independently, even if their ids are duplicated or null. Other columns are ignored.
    """
    scanned_docs = with_row_ids(
        docs.select("doc_id", _extract_candidates(rules).alias("parts"))
    )
    kinds, roles, weak_flags = (
        F.lit([getattr(rule, name) for rule in rules])
        for name in ("kind", "role", "weak")
    )

    parts = (
        scanned_docs.where(F.size("parts") > 1)
        .select("row_no", F.explode("parts").alias("part"))
        .where("part.links")
        .select(
            "row_no",
            "part",
            "part.*",
            (roles[F.col("part.rule")] == SECRET).alias("is_secret"),
        )
    )
    confirmed_parts = _join_complementary_parts(
        parts.where(weak_flags[F.col("rule")]), parts, reach
    )
    linked_parts = confirmed_parts.groupBy("row_no").agg(
        F.collect_set("part").alias("linked")
    )

    strong_parts = F.filter("parts", lambda part: ~weak_flags[part["rule"]])
    spans = F.transform(
        F.sort_array(F.concat(strong_parts, F.coalesce("linked", F.array()))),
        lambda part: F.struct(
            kinds[part["rule"]].alias("kind"),
            roles[part["rule"]].alias("role"),
            weak_flags[part["rule"]].alias("weak"),
            part["start"].alias("start"),
            part["end"].alias("end"),
        ),
    )
    return scanned_docs.join(linked_parts, "row_no", "left").select(
        "doc_id", spans.alias("spans")
    )


def _join_complementary_parts(
    candidates: DataFrame, parts: DataFrame, reach: int | None
) -> DataFrame:
    """Find candidates with a complementary part within ``reach``, using a binned range join.

    Each bin is aggregated to the minimum start and maximum end of its parts. A candidate's search
    range spans at least two bins, so only one bound can fail in each. The aggregates therefore give
    exact results while avoiding a pairwise join in dense scopes. Without ``reach``, a semi join on
    the scope and the opposite ``is_secret`` value is sufficient.
    """
    if reach is None:
        complement_keys = parts.select(
            "row_no", "scope", (~F.col("is_secret")).alias("is_secret")
        ).distinct()
        return candidates.join(complement_keys, complement_keys.columns, "semi")
    bin_width = max(reach, 1)

    def explode_bins(lower: Column, upper: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(lower / bin_width), F.floor(upper / bin_width))
        ).alias("stretch")

    start, end = F.col("start"), F.col("end")
    join_keys = ["row_no", "scope", "stretch", "is_secret"]
    bin_bounds = parts.select("*", explode_bins(start, end)).withColumn(
        "is_secret", ~F.col("is_secret")
    )
    bin_bounds = bin_bounds.groupBy(*join_keys).agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end")
    )
    joined_df = candidates.select("*", explode_bins(start - reach, end + reach)).join(
        bin_bounds, join_keys
    )
    return joined_df.where(
        (F.col("first_start") <= end + reach) & (F.col("last_end") >= start - reach)
    )


def _extract_candidates(rules: Sequence[Rule]) -> Column:
    """Extract all candidate parts. A linear-time RE2 prefilter selects the few texts that match a rule."""
    arrow_type = to_arrow_type(DataType.fromDDL(_PARTS_SCHEMA))

    def scan(texts: pa.Array) -> pa.Array:
        results = [()] * len(texts)
        row_indices = np.flatnonzero(
            pc.match_substring_regex(texts, "|".join(rule.pattern for rule in rules))
        )
        matched_texts = texts.take(row_indices)
        rule_hits = np.array(
            [pc.match_substring_regex(matched_texts, rule.pattern) for rule in rules],
            bool,
        )
        for row_idx, text, rule_mask in zip(row_indices, matched_texts, rule_hits.T):
            indexed_rules = [
                (rule_idx, rules[rule_idx])
                for rule_idx in np.flatnonzero(rule_mask).tolist()
            ]
            results[row_idx] = list(
                _match_rules(text.as_py().decode(errors="replace"), indexed_rules)
            )
        return pa.array(results, arrow_type)

    return F.arrow_udf(scan, _PARTS_SCHEMA)(text_bytes())


def _match_rules(text: str, rules: Sequence[tuple[int, Rule]]) -> Iterator[tuple]:
    scope_ends = [end.start() for end in _SCOPE_END.finditer(text)]
    seen_spans = set()
    for rule_idx, rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            is_linkable = all(
                re.search(pattern, text[start:end]) for pattern in rule.needs
            )
            if (
                end - start < rule.min_length
                or rule.weak
                and (not is_linkable or (start, end) in seen_spans)
            ):
                continue
            seen_spans.add((start, end))
            if rule.whole:
                start, end = match.span()
            yield start, rule_idx, end, bisect.bisect(scope_ends, start), is_linkable
