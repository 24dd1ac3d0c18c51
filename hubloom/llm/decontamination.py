"""Detect benchmark items in a corpus, even when their numbers, names and units were changed.

Each text has two token views: its template, and its lowercased tokens, which are case-insensitive.
Sliding windows (n-grams) from both views are joined to the benchmark's windows by hash. The hits
for one item at one offset in a document form an alignment. An alignment is valid if its slots map
consistently: a value repeated in the item must have the same replacement throughout, and distinct
names must remain distinct. It must also preserve enough of the item's wording; otherwise any
numeric table or list of names would match.

Only DataFrame functions are used. If the benchmark has few enough windows, they are broadcast so
the corpus is scanned once without a shuffle; otherwise a salted shuffle join is used.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubloom.llm import templates
from hubloom.llm.corpus import Corpus, join_by_key, text_or_empty
from hubloom.llm.expressions import let, window_hashes
from hubloom.operators.skew import lookup_join
from hubloom.runtime import materialize

_TEMPLATE, _VERBATIM = 0, 1
_ALIGNMENT_KEY = ["key", "item", "view", "offset"]

# A single word among placeholders, as in "Ann Lee and Bo Chan", is too generic to identify an item.
_MIN_WORDS = 2


@dataclass(frozen=True)
class OverlapConfig:
    """Token overlap thresholds for flagging a document as contaminated.

    Attributes:
        window: number of tokens in each window used for the join.
        min_tokens: minimum number of item tokens that consistent windows must cover. Items with
            fewer tokens must be fully covered.
        shortest_item: minimum item length. Shorter items are ignored because they are common in
            ordinary prose. Items at least this long but shorter than one window must match in
            full, with all their wording preserved.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.shortest_item <= self.window:
            raise ValueError("the shortest item must have from one token to one window")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag each document that contains a benchmark item.

    Null text in either table is treated as empty and matches nothing. Items are deduplicated by
    text, keeping the smallest id. Each input row produces one output row, even if its id is
    duplicated or null. Other columns are ignored. An empty corpus returns an empty result, and an
    empty benchmark marks every document as clean.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.

    Returns:
        ``doc_id``, ``contaminated`` and ``n_items``, plus the ``item_id``, ``coverage`` (fraction
        of tokens matched) and ``changed_slots`` of the item with the most ``matched_tokens``.
    """
    texts = Corpus.of(docs, id_column, text_column).texts
    rank_key = F.expr(
        "struct(-matched_tokens, changed_slots, item_id, coverage, matched_tokens)"
    )
    match_summary = (
        _find_item_matches(texts, benchmark, config)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.min(rank_key).alias("best"))
    )
    return texts.join(match_summary, "key", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.matched_tokens, 0) AS matched_tokens",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.changed_slots, 0) AS changed_slots",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_contamination` marks as clean, preserving all columns."""
    corpus = Corpus.of(docs, id_column, text_column)
    return corpus.without(_find_item_matches(corpus.texts, benchmark, config))


def _build_token_views(text: Column) -> Column:
    def build_views(raw_tokens: Column) -> Column:
        return let(
            templates.values(raw_tokens),
            lambda lowercased: F.array(
                templates.build_template(raw_tokens, lowercased), lowercased
            ),
        )

    return let(templates.tokens(text), build_views)


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return one row per item window, with its ``hash`` and its tokens' ``kinds`` and ``values``.

    ``is_bare`` flags placeholder-only windows. ``item_words`` counts the item's wording tokens.
    """
    wording_mask = F.zip_with(
        F.col("views")[_TEMPLATE], F.col("views")[_VERBATIM], templates.is_wording
    )
    items = (
        benchmark.groupBy(text_or_empty(F.col("text")).alias("text"))
        .agg(F.min("item_id").alias("item_id"))
        .select(
            F.xxhash64("text").alias("item"),
            "item_id",
            _build_token_views(F.col("text")).alias("views"),
        )
        .withColumn("item_tokens", F.size(F.col("views")[_VERBATIM]))
        .withColumn("item_words", F.size(F.array_remove(wording_mask, False)))
        .withColumn("length", F.least("item_tokens", F.lit(config.window)))
    )

    def slice_window(start: Column) -> Column:
        return F.transform("views", lambda view: F.slice(view, start, "length"))

    starts = F.expr("sequence(1, item_tokens - length + 1)")
    windows = (
        materialize(items, "items")
        .filter(F.col("length") >= config.shortest_item)
        .select(
            "*",
            F.posexplode(F.transform(starts, slice_window)).alias("item_pos", "parts"),
        )
        .drop("views")
        .select("*", F.posexplode("parts").alias("view", "part"))
    )
    lengths = range(config.shortest_item, config.window + 1)
    hashes = [
        F.when(F.col("length") == n, window_hashes(F.col("part"), n)[0])
        for n in lengths
    ]
    return windows.select(
        F.expr("* EXCEPT (parts, part)"),
        F.coalesce(*hashes).alias("hash"),
        F.forall("part", templates.is_slot).alias("is_bare"),
        F.col("part").alias("kinds"),
        F.col("parts")[_VERBATIM].alias("values"),
    )


def _find_window_hits(
    texts: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the item windows found in each document, with the document ``key`` and ``pos``.

    A window of only number placeholders matches every position in a numeric table. To avoid a join
    explosion, placeholder-only hits are recorded once for all items, then assigned to an item only
    at offsets where it has another hit (an anchor).
    """
    windows = materialize(_build_item_windows(benchmark, config), "windows")
    counts_by_length = dict(windows.groupBy("length").count().collect())
    lengths = sorted({config.window, *counts_by_length})

    def hash_views(views: Column) -> Column:
        token_views = views[_TEMPLATE], views[_VERBATIM]
        return F.array(
            *(window_hashes(view, n) for view in token_views for n in lengths)
        )

    doc_hashes = texts.select(
        "key",
        F.explode_outer(let(_build_token_views(F.col("text")), hash_views)).alias(
            "hashes"
        ),
    ).select("key", F.posexplode_outer("hashes").alias("pos", "hash"))
    join_windows = partial(
        lookup_join, lookup_rows=sum(counts_by_length.values()), spread_by="key"
    )
    placeholder_windows = windows.filter("is_bare")
    window_lookup = windows.filter("NOT is_bare").unionByName(
        placeholder_windows.select("hash", "is_bare").distinct(),
        allowMissingColumns=True,
    )
    hits = materialize(join_windows(doc_hashes, window_lookup, ["hash"]), "hits")
    anchor_hits = hits.filter("NOT is_bare")
    placeholder_hits = hits.filter("is_bare")
    offsets = anchor_hits.selectExpr(
        "key", "item", "pos - item_pos AS offset"
    ).distinct()
    aligned_placeholder_hits = (
        join_windows(offsets, placeholder_windows, ["item"])
        .selectExpr("* EXCEPT (offset)", "offset + item_pos AS pos")
        .join(
            placeholder_hits.select("key", "pos", "hash"),
            ["key", "pos", "hash"],
            "left_semi",
        )
    )
    return anchor_hits.unionByName(materialize(aligned_placeholder_hits, "bare-hits"))


def _find_item_matches(
    texts: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return one row per document-item pair whose consistent alignments cover enough tokens."""
    hits = _find_window_hits(texts, benchmark, config)
    aligned_tokens = (
        hits.select("*", F.posexplode("kinds").alias("step", "kind"))
        .selectExpr(
            "key",
            "struct(item AS hash, item_id AS id, item_tokens AS tokens, item_words) AS item",
            "view",
            "pos - item_pos AS offset",
            "pos + step AS pos",
            "kind",
            "values[step] AS item_value",
        )
        .distinct()
        .join(_get_hit_token_values(hits, texts), ["key", "pos"])
    )
    flagged_tokens = aligned_tokens.withColumn(
        "conflict", _has_alignment_conflict()
    ).select(
        "*",
        F.bool_or("conflict")
        .over(Window.partitionBy(*_ALIGNMENT_KEY))
        .alias("is_refuted"),
        _is_significant_match(config).alias("is_telling"),
    )
    return (
        flagged_tokens.filter("is_telling AND NOT is_refuted")
        .groupBy("key", "item", F.expr("pos - offset"))
        .agg(F.expr("bool_and(value != item_value) AS is_changed"))
        .groupBy("key", "item")
        .agg(
            F.count("*").alias("matched_tokens"),
            F.count_if("is_changed").alias("changed_slots"),
        )
        .filter(f"matched_tokens >= least({config.min_tokens}, item.tokens)")
        .selectExpr(
            "*", "item.id AS item_id", "matched_tokens / item.tokens AS coverage"
        )
    )


def _get_hit_token_values(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the token ``value`` at each ``key`` and ``pos`` covered by a hit.

    Only documents with hits are tokenized.
    """
    hit_positions = (
        hits.select(
            "key", F.explode(F.expr("sequence(pos, pos + length - 1)")).alias("pos")
        )
        .groupBy("key")
        .agg(F.collect_set("pos").alias("positions"))
    )

    def select_hit_tokens(raw_tokens: Column) -> Column:
        def get_token(pos: Column) -> Column:
            return F.struct(
                pos.alias("pos"), F.lower(F.get(raw_tokens, pos)).alias("value")
            )

        return F.transform("positions", get_token)

    hit_positions = materialize(hit_positions, "covered")
    candidates = join_by_key(texts, hit_positions.select("key"), "left_semi").join(
        hit_positions, "key"
    )
    return candidates.select(
        "key", F.inline_outer(let(templates.tokens(F.col("text")), select_hit_tokens))
    )


def _is_significant_match(config: OverlapConfig) -> Column:
    """Check whether a token's alignment matches the item's content, not just its structure.

    The alignment must preserve half a window of the item's wording, or all of it if the item has
    less wording than that or is shorter than one window. An alignment with ``min_tokens`` unchanged
    tokens of any kind also qualifies.
    """
    alignment_spec = Window.partitionBy(*_ALIGNMENT_KEY)
    is_unchanged = F.col("value") == F.col("item_value")
    is_unchanged_word = is_unchanged & templates.is_wording(
        F.col("kind"), F.col("item_value")
    )
    item_words = F.col("item.item_words")
    half_window = F.lit(config.window / 2)
    is_short = F.col("item.tokens") < config.window
    required_words = F.when(is_short, item_words).otherwise(
        F.least(item_words, half_window)
    )
    return (
        (F.col("view") == _VERBATIM)
        | (
            F.count_if(is_unchanged_word).over(alignment_spec)
            >= F.greatest(required_words, F.lit(_MIN_WORDS))
        )
        | (F.count_if(is_unchanged).over(alignment_spec) >= config.min_tokens)
    )


def _has_alignment_conflict() -> Column:
    """Check whether an aligned token violates the slot mapping or reveals a hash collision."""

    def has_multiple_values(column: str, group_by: str) -> Column:
        window_spec = Window.partitionBy(*_ALIGNMENT_KEY, "kind", group_by)
        return F.min(column).over(window_spec) != F.max(column).over(window_spec)

    merges_names = (F.col("kind") == templates.NAME) & has_multiple_values(
        "item_value", group_by="value"
    )
    return F.when(
        templates.is_slot(F.col("kind")),
        has_multiple_values("value", group_by="item_value") | merges_names,
    ).otherwise(~F.col("value").eqNullSafe(F.col("item_value")))
