"""Remove boilerplate lines using a fixed-depth template tree, as in the Drain log parser.

Each line is routed to a leaf by its token count and then by its leading tokens (He, Zhu, Zheng and
Lyu, 2017). Within the leaf, positions where it differs from similar lines become wildcards, which
gives its template. Lines whose template recurs across documents are dropped. A few texts may share
a short line by chance, but not a long one, so long lines are deduplicated once two texts share them.

A log parser compares each line with the templates seen so far, which depends on line order and puts
a whole leaf into one task. Here templates are derived from token counts, so the result is independent
of ordering and partitioning, and a skewed leaf is distributed across all tasks:

1. Tokens containing a digit are masked as wildcards up front, unless the line has no other token.
2. A line may gain one more wildcard per ``TOKENS_PER_WILDCARD`` tokens after the leading ones, up to
   ``max_fields``. Those tokens are split into one more segment than this budget. Lines that match the
   same template must share a whole segment, so only lines with a shared segment become candidates.
3. A token's support is the number of distinct candidate lines in the leaf that have it at the same
   position. In a line with a budget of f wildcards, tokens with lower support than its (f + 1)-th
   least supported token are masked.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.llm.texts import WORD
from skyledger.operators.broadcast import broadcast_if_small
from skyledger.storage.workspace import materialize

WILDCARD = "<*>"
TOKENS_PER_WILDCARD = 3


@dataclass(frozen=True)
class TemplateTree:
    """Tree settings: the first ``leading_tokens`` select the leaf, and ``max_fields`` caps learned wildcards."""

    leading_tokens: int = 2
    max_fields: int = 3

    def leaf(self) -> Column:
        """Return the leaf key: a hash of the token count and the leading tokens."""
        return F.xxhash64(F.size("tokens"), F.slice("tokens", 1, self.leading_tokens))

    def room(self) -> Column:
        """Return the wildcard budget: how many of ``tokens`` may become wildcards."""
        return F.least(
            F.floor(self._free() / TOKENS_PER_WILDCARD), F.lit(self.max_fields)
        ).cast("int")

    def stretches(self) -> Column:
        """Hash each segment of ``tokens`` with its leaf and offset. Empty if the wildcard budget is zero."""
        num_segments = self.room() + 1
        bounds = [
            F.floor(self._free() * i / num_segments).cast("int")
            for i in range(self.max_fields + 2)
        ]
        hashes = [
            F.xxhash64(
                self.leaf(),
                start,
                F.slice("tokens", self.leading_tokens + start + 1, end - start),
            )
            for start, end in zip(bounds, bounds[1:])
        ]
        return F.slice(
            F.array(*hashes), 1, F.when(num_segments > 1, num_segments).otherwise(0)
        )

    def _free(self) -> Column:
        return F.greatest(F.size("tokens") - self.leading_tokens, F.lit(0))


def drop_template_lines(
    docs: DataFrame,
    min_docs: int = 5,
    tree: TemplateTree = TemplateTree(),
    long_line_tokens: int = 8,
) -> DataFrame:
    """Remove lines whose template occurs in at least ``min_docs`` distinct texts.

    A template with at least ``long_line_tokens`` tokens that occurs in fewer texts is kept only in the
    first of them, so content shared by near-duplicates is kept once. The first text is the one with
    the smallest ``doc_id``; null ids sort last, and a hash of the text breaks ties.

    Lines are split on line feeds. ``text`` is replaced by the remaining lines, ``n_lines`` is the
    original line count and ``n_dropped`` the number removed; existing columns with these names are
    overwritten. Duplicate texts, including duplicate rows, count as one document and get the same
    result. Blank lines are always kept, a null text stays null with zero lines, and no row is dropped.
    """
    parsed = _tokenize_lines(_lines(docs))
    is_long = (F.size("tokens") >= long_line_tokens).alias("long")
    segment_hashes = tree.stretches().alias("cuts")
    occurrences = materialize(
        parsed.select(
            "doc_id", "text_key", "line_no", "line_key", "form", is_long, segment_hashes
        )
    )
    templates = broadcast_if_small(
        materialize(_mine_templates(docs, occurrences, tree))
    )
    occurrences = occurrences.join(templates, "form", "left").select(
        "doc_id",
        "text_key",
        "line_no",
        "long",
        F.coalesce("template", "form").alias("template"),
    )
    to_drop = _find_occurrences_to_drop(occurrences, min_docs)
    drops_by_text = materialize(
        to_drop.groupBy("text_key").agg(F.collect_set("line_no").alias("dropped"))
    )

    # Pack the input columns into a struct to avoid name collisions.
    packed = docs.drop("n_lines", "n_dropped").select(
        _text_key(), F.struct("*").alias("doc")
    )
    joined = packed.join(broadcast_if_small(drops_by_text), "text_key", "left").select(
        "doc", "dropped", evaluate_once(F.split("doc.text", "\n")).alias("lines")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(cleaned_text)
    return joined.select(
        F.col("doc").withField("text", text).alias("doc"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select("doc.*", "n_lines", "n_dropped")


def _find_occurrences_to_drop(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """Return all occurrences of common templates, and those of other long templates outside their first text."""
    doc_counts = occurrences.groupBy("template", "long").agg(
        F.count_distinct("text_key").alias("docs")
    )
    doc_counts = doc_counts.withColumn("common", F.col("docs") >= min_docs)
    recurring = materialize(
        doc_counts.filter("common OR long AND docs > 1").select("template", "common")
    )
    recurring = broadcast_if_small(recurring)

    first_key = F.min_by(
        "text_key", F.struct(F.isnull("doc_id"), "doc_id", "text_key")
    ).alias("first")
    first_texts = (
        occurrences.join(recurring.filter("NOT common"), "template", "semi")
        .groupBy("template")
        .agg(first_key)
    )
    lookup = materialize(
        first_texts.unionByName(
            recurring.filter("common").select("template"), allowMissingColumns=True
        )
    )
    return occurrences.join(broadcast_if_small(lookup), "template").filter(
        ~F.col("first").eqNullSafe(F.col("text_key"))
    )


def _mine_templates(
    docs: DataFrame, occurrences: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the ``template`` of each ``form`` that gains a wildcard. Only candidate lines are re-tokenized."""
    segments = occurrences.select(
        "line_key", "form", F.explode("cuts").alias("stretch")
    )
    shared = segments.groupBy("stretch").agg(
        (F.min("form") < F.max("form")).alias("shared")
    )
    shared = broadcast_if_small(materialize(shared.filter("shared").select("stretch")))
    candidates = (
        segments.join(shared, "stretch", "semi")
        .groupBy("form")
        .agg(F.min("line_key").alias("line_key"))
    )
    candidates = broadcast_if_small(materialize(candidates.select("line_key")))
    forms = _tokenize_lines(
        _lines(docs).join(candidates, "line_key", "semi").select("line").distinct()
    )

    tokens = forms.select(
        "form", tree.leaf().alias("leaf"), tree.room().alias("room"), "tokens"
    )
    tokens = materialize(tokens).select(
        "form", "leaf", "room", F.posexplode("tokens").alias("place", "token")
    )
    tokens = tokens.withColumn("node", F.xxhash64("leaf", "place", "token"))
    support = materialize(
        tokens.groupBy("node").agg(F.count("*").alias("support")).filter("support > 1")
    )
    tokens_with_support = tokens.join(support, "node", "left").fillna(1, ["support"])
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("place", "token", "support"))
    ).alias("tokens")
    lines = tokens_with_support.groupBy("form", "room").agg(sorted_tokens)

    support_threshold = evaluate_once(
        F.sort_array("tokens.support")[F.col("room")]
    ).alias("least_fixed")
    template = F.transform(
        "tokens",
        lambda entry: F.when(
            entry["support"] < F.col("least_fixed"), WILDCARD
        ).otherwise(entry["token"]),
    )
    wildcard_lines = lines.select("*", support_threshold).filter(
        F.array_min("tokens.support") < F.col("least_fixed")
    )
    return wildcard_lines.select("form", F.xxhash64(template).alias("template"))


def _text_key() -> Column:
    return F.struct(
        F.xxhash64("text").alias("hash"), F.octet_length("text").alias("bytes")
    ).alias("text_key")


def _lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", "text", evaluate_once(_text_key()).alias("text_key"))
    lines = keyed.select(
        "doc_id",
        "text_key",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    return lines.withColumn("line_key", F.xxhash64("line"))


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines, split the rest into ``tokens`` with numbers masked, and hash the tokens as ``form``."""
    words = evaluate_once(F.regexp_extract_all("line", F.lit(WORD), 0)).alias("words")
    masked = F.transform(
        "words", lambda word: F.when(word.rlike("[0-9]"), WILDCARD).otherwise(word)
    )
    should_mask = F.col("line").rlike("[0-9]") & F.exists(
        "words", lambda word: ~word.rlike("[0-9]")
    )
    non_blank = lines.select("*", words).filter(F.size("words") > 0)
    tokenized = non_blank.withColumn(
        "tokens", F.when(should_mask, masked).otherwise(F.col("words"))
    )
    return tokenized.withColumn("form", F.xxhash64("tokens")).drop("words")
