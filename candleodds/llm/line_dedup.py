"""Near-duplicate line removal using an exact set-similarity join in pure Spark SQL.

The join is PPJoin (Xiao et al., 2008). Each line is a set of words sorted by ascending frequency, and
only its *prefix* is indexed, since similar lines must share a prefix word. Candidates are pruned by the
length and positional filters, a bitmap filter (Sandes et al., 2017) and, for long lines, a count filter
on a slightly longer prefix (Wang et al., 2012). None of the filters produces false negatives. The
remaining candidates are verified against the original words.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from candleodds.functions.expressions import add_columns, aggregate, project
from candleodds.llm.corpus import (
    DOCUMENT_KEY,
    to_fraction,
    checkpoint,
    on_all_cores,
    unwrap_rows,
    wrap_rows,
)
from candleodds.operators.skew import join_by_key
from candleodds.sources.scratch import release_materialized

# Number of hash slots for word counts, regardless of corpus size. Collisions only make the ordering less precise.
RARITY_SLOTS = 1 << 20

# Number of adjacent slots aggregated as columns of one group, which keeps a task's counts in the CPU cache.
_SLOTS_PER_ROW = 16

_OTHER_WHITESPACE = ("\\t", "\\r", "\\u000B", "\\u000C")
_IS_BLANK = f"trim(LEADING ' {''.join(_OTHER_WHITESPACE)}' FROM line) = ''"

# A single 64-bit bitmap is selective enough up to this many words. Longer lines get one bitmap per quarter
# of the tokens; the fourth is derived from the others and is not stored.
_NARROW_BITMAP_MAX_WORDS = 96
_QUARTER_COLUMNS = ("first_quarter", "second_quarter", "third_quarter")

# A prefix token with more candidate lines than this is treated as a cluster. Affects performance only.
_MIN_CLUSTER_LINES = 8


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, *, rarity_slots: int = RARITY_SLOTS
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are split on line feeds. Words are split on ASCII whitespace and compared without normalization.
    Lines are ordered by ``doc_id`` and then by position, and an earlier line counts even if it is itself removed.
    Returns every row and column of ``docs`` with the deduplicated ``text``, ``n_lines`` (before removal) and
    ``n_removed``; existing columns with those names are replaced.

    Blank lines are always kept. A null text stays null and has no lines. Lines and texts are never truncated.
    Null ids sort first, and texts that share an id are ordered by hash. Rows with the same id and text are
    treated as one document and get the same result. Empty input produces empty output.
    """
    cleaned = _rebuild_texts(
        docs, _find_kept_lines(docs, to_fraction(threshold), rarity_slots)
    )
    return unwrap_rows(cleaned, text="text", n_lines="n_lines", n_removed="n_removed")


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, *, rarity_slots: int = RARITY_SLOTS
) -> DataFrame:
    """Like :func:`dedup_lines`, but return only the input columns and drop rows whose words were all removed.

    If there is an ``n_chars`` column, it is recomputed for rows whose text changed.
    """
    cleaned = _rebuild_texts(
        docs, _find_kept_lines(docs, to_fraction(threshold), rarity_slots)
    )
    retained = cleaned.filter(
        r"has_kept_words OR row.text IS NULL OR row.text NOT RLIKE r'\S'"
    )
    if length_type := dict(docs.dtypes).get("n_chars"):
        return unwrap_rows(
            retained,
            text="text",
            n_chars=f"IF(n_removed > 0, length(text)::{length_type}, row.n_chars)",
        )
    return unwrap_rows(retained, text="text")


def _find_kept_lines(
    docs: DataFrame, threshold: Fraction, rarity_slots: int
) -> DataFrame:
    """Return a checkpoint of each document's line numbers for non-blank lines with no earlier match."""
    texts = on_all_cores(project(docs, "text", doc=DOCUMENT_KEY))
    # Disable Parquet dictionary encoding: hashes compress poorly, and it would cost a lookup per value.
    token_sets = checkpoint(
        _distinct_lines(texts), **{"parquet.enable.dictionary": "false"}
    )
    candidates = _find_candidate_postings(token_sets, threshold, rarity_slots)
    lines = _load_candidate_lines(texts, candidates)

    cluster_dups = _match_representatives(candidates, lines, threshold)
    other_dups = _find_later_duplicates(
        candidates.join(cluster_dups, "set_id", "left_anti"),
        candidates,
        lines,
        threshold,
    )
    duplicates = checkpoint(cluster_dups.union(other_dups))

    retained = join_by_key(
        token_sets.select("set_id", "place.*"),
        duplicates,
        ["set_id"],
        "set_id",
        "left_anti",
    )
    # Repartition first: a document's lines are scattered, so map-side aggregation would build one-element lists.
    kept_lines = checkpoint(
        aggregate(retained.repartition("doc"), ["doc"], kept="collect_list(line_no)")
    )
    release_materialized(token_sets, candidates, lines, cluster_dups, duplicates)
    return kept_lines


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct non-blank line's first occurrence (``place``), count (``copies``) and ``tokens``.

    A token is a word's 32-bit hash. Colliding words remain separate tokens, which can only add candidates.
    """
    lines = texts.selectExpr(
        "doc", "posexplode(split(text, '\\n')) AS (line_no, line)"
    ).filter(f"NOT {_IS_BLANK}")
    distinct = aggregate(
        lines, ["line"], place="min(struct(doc, line_no))", copies="count(*)"
    )
    hashed = project(
        distinct,
        "place",
        "copies",
        tokens=f"transform({_distinct_words('line')}, word -> hash(word))",
    )
    return add_columns(
        hashed, size="size(tokens)", set_id="monotonically_increasing_id()"
    )


def _rarity_by_slot(token_sets: DataFrame, num_slots: int) -> DataFrame:
    """Return one array of per-slot log counts over all distinct lines, shifted above the 32 token bits."""
    # Use one task per core, since each task emits counts for most slots regardless of its input size.
    coalesced = token_sets.coalesce(
        token_sets.sparkSession.sparkContext.defaultParallelism
    )
    slots = coalesced.selectExpr("explode(tokens) AS token").selectExpr(
        f"pmod(token, {num_slots}) AS slot"
    )
    slots = project(
        slots, band=f"slot DIV {_SLOTS_PER_ROW}", lane=f"slot % {_SLOTS_PER_ROW}"
    )
    count_exprs = {
        f"lane_{lane}": f"count_if(lane = {lane})" for lane in range(_SLOTS_PER_ROW)
    }
    all_bands = token_sets.sparkSession.range(
        math.ceil(num_slots / _SLOTS_PER_ROW)
    ).selectExpr("id AS band")
    counts = all_bands.join(aggregate(slots, ["band"], **count_exprs), "band", "left")
    entries = ", ".join(
        f"shiftleft(floor(4 * log2(1 + coalesce({lane}, 0))), 32)"
        for lane in count_exprs
    )
    return project(
        counts,
        rarity=f"flatten(sort_array(collect_list(struct(band, array({entries}) AS row))).row)",
    )


def _distinct_words(line: str) -> str:
    """Build SQL for a line's distinct words. Splitting on a space is much faster than a regex and usually enough."""
    has_other_space = " OR ".join(
        f"contains({line}, '{space}')" for space in _OTHER_WHITESPACE
    )
    return f"array_except(IF({has_other_space}, split({line}, r'\\s'), split({line}, ' ')), array(''))"


def _bitmap_columns() -> dict[str, str]:
    """Build SQL for 64-bit XOR bitmaps, whose Hamming distance is a lower bound on the number of differing words."""
    flip_bit = "bits ^ shiftleft(1L, token)"
    bitmaps = {"bitmap": f"aggregate(tokens, 0L, (bits, token) -> {flip_bit})"}
    for quarter, name in enumerate(_QUARTER_COLUMNS):
        step = f"IF(token & 192 = {64 * quarter}, {flip_bit}, bits)"
        bitmaps[name] = (
            f"IF(size > {_NARROW_BITMAP_MAX_WORDS}, aggregate(tokens, 0L, (bits, token) -> {step}), NULL)"
        )
    return bitmaps


def _required_prefix_overlap(size: str, threshold: Fraction) -> str:
    """Build SQL for the number of prefix tokens a match must share. Each after the first extends the prefix by one."""
    return f"(1 + {size} * {threshold.numerator}L DIV {64 * threshold.denominator})"


def _candidate_condition(threshold: Fraction) -> Column:
    """Build the join condition for postings ``a`` and ``b`` with the same key, most selective filter first."""
    numer = threshold.numerator
    denom = threshold.denominator
    distance_bound = f"(a.size + b.size) * {denom - numer}L"
    full_xor, *quarter_xors = (
        f"a.{name} ^ b.{name}" for name in ("bitmap", *_QUARTER_COLUMNS)
    )
    wide_distance = " + ".join(
        f"bit_count({bits})"
        for bits in (*quarter_xors, " ^ ".join([full_xor, *quarter_xors]))
    )
    return expr(
        f"a.key = b.key AND coalesce(bit_count({full_xor}), 0) * {numer + denom}L <= {distance_bound}"
        " AND a.size <= b.reach AND b.size <= a.reach"
        f" AND coalesce({wide_distance}, 0) * {numer + denom}L <= {distance_bound}"
    )


def _build_postings(
    token_sets: DataFrame, rarity: DataFrame, threshold: Fraction, num_slots: int
) -> DataFrame:
    """Return one row per line and prefix token, keyed by token and size class (the bit length of the set size).

    ``reach`` is the largest set size that the tokens from this position on could match. It implements the
    positional filter and, at the first position, the length filter. Two lines are joined in the size class
    of the larger one, so each line is also indexed in every higher class up to its ``reach``.
    """
    numer = threshold.numerator
    denom = threshold.denominator
    min_overlap = _required_prefix_overlap("size", threshold)
    sorted_tokens = f"sort_array(transform(tokens, token -> coalesce(rarity[pmod(token, {num_slots})] + token, 0L)))"
    prefixes = project(
        token_sets.withColumn("rarity", rarity.scalar()),
        "set_id",
        "size",
        prefix=f"slice({sorted_tokens}, 1, int(size - (size * {numer}L + {denom - 1}) DIV {denom} + {min_overlap}))",
        **_bitmap_columns(),
    )
    size_classes = f"explode(sequence(length(bin(size)), length(bin(size * {denom}L DIV {numer}))))"
    with_size_class = add_columns(prefixes, size_class=size_classes)
    # Prefixes are never empty. posexplode_outer stops Spark from recomputing each one for an emptiness check.
    postings = with_size_class.selectExpr(
        "*", "posexplode_outer(prefix) AS (position, ranked)"
    )
    max_overlap = f"least(size, size - position + {min_overlap} - 1)"
    postings = add_columns(
        postings, reach=f"{max_overlap} * {numer + denom} DIV {numer} - size"
    )
    eligible = postings.filter("greatest(size, reach) >= shiftleft(1L, size_class - 1)")
    join_key = "shiftleft(bigint(size_class), 32) | (ranked & 4294967295)"
    return project(
        eligible, "set_id", "size", "reach", "bitmap", *_QUARTER_COLUMNS, key=join_key
    )


def _find_candidate_postings(
    token_sets: DataFrame, threshold: Fraction, num_slots: int
) -> DataFrame:
    """Return a checkpoint of postings with a candidate match. The semi join short-circuits and emits no pairs."""
    rarity = checkpoint(_rarity_by_slot(token_sets, num_slots))
    postings = _build_postings(token_sets, rarity, threshold, num_slots).hint("merge")
    matched = postings.alias("a").join(
        postings.alias("b"),
        _candidate_condition(threshold) & expr("a.set_id != b.set_id"),
        "semi",
    )
    candidates = checkpoint(
        matched.join(token_sets.select("set_id", "place", "copies"), "set_id")
    )
    release_materialized(rarity)
    return candidates


def _load_candidate_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Re-read the candidate lines from their documents and return them as a checkpoint."""
    locations = candidates.select("place.*", "set_id").distinct()
    locations_by_doc = checkpoint(
        aggregate(locations, ["doc"], wanted="collect_list(struct(line_no, set_id))")
    )
    doc_lines = project(
        join_by_key(texts, locations_by_doc, ["doc"], "doc"),
        "wanted",
        lines="split(text, '\\n')",
    )
    lines = project(
        doc_lines.selectExpr("lines", "inline(wanted)"), "set_id", line="lines[line_no]"
    )
    lines = checkpoint(lines.dropDuplicates(["set_id"]))
    release_materialized(locations_by_doc)
    return lines


def _match_representatives(
    candidates: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a checkpoint of the lines that match a cluster's earliest or most frequent line.

    This covers most of a cluster, leaving few lines to compare against all their predecessors.
    """
    clusters = aggregate(candidates, ["key"], members="count(*)").filter(
        f"members > {_MIN_CLUSTER_LINES}"
    )
    clusters = checkpoint(clusters.select("key"))
    members = join_by_key(candidates, clusters, ["key"], "set_id", "left_semi")
    posting = (
        f"struct(set_id, place, size, reach, bitmap, {', '.join(_QUARTER_COLUMNS)})"
    )
    agg_expr = (
        f"array(min_by({posting}, place), min_by({posting}, struct(-copies, place)))"
    )
    representatives = checkpoint(
        aggregate(members, ["key"], chosen=agg_expr).selectExpr(
            "key", "inline(array_distinct(chosen))"
        )
    )
    duplicates = checkpoint(
        _find_later_duplicates(members, representatives, lines, threshold)
    )
    release_materialized(clusters, representatives)
    return duplicates


def _find_later_duplicates(
    later: DataFrame, earlier: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``set_id`` of each line in the ``later`` postings that matches a preceding line in ``earlier``."""
    pairs = later.alias("a").join(
        earlier.alias("b"), _candidate_condition(threshold) & expr("b.place < a.place")
    )
    pairs = project(
        pairs, set_id="a.set_id", other="b.set_id", size="a.size", other_size="b.size"
    )
    min_overlap = _required_prefix_overlap("least(size, other_size)", threshold)
    candidates = aggregate(pairs, pairs.columns, shared="count(*)").filter(
        f"shared >= {min_overlap}"
    )
    line_pairs = candidates.join(
        project(lines, other="set_id", other_line="line"), "other"
    ).join(lines, "set_id")
    overlap = f"size(array_intersect({_distinct_words('line')}, {_distinct_words('other_line')}))"
    is_similar = f"{overlap} * {threshold.numerator + threshold.denominator}L >= (size + other_size) * {threshold.numerator}L"
    return line_pairs.filter(is_similar).select("set_id").distinct()


def _rebuild_texts(docs: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its ``kept_lines`` and its blank lines."""
    # Skip the broadcast check: `kept_lines` has a row for nearly every document.
    joined = wrap_rows(docs, doc=DOCUMENT_KEY).join(kept_lines, "doc", "left")
    doc_lines = project(joined, "row", "kept", lines="split(row.text, '\\n')")
    blank_line_numbers = f"array_compact(transform(lines, (line, line_no) -> IF({_IS_BLANK}, line_no, NULL)))"
    line_numbers = f"sort_array(concat(coalesce(kept, array()), {blank_line_numbers}))"
    return add_columns(
        add_columns(doc_lines, kept=line_numbers, has_kept_words="kept IS NOT NULL"),
        text="array_join(transform(kept, line_no -> lines[line_no]), '\\n')",
        n_lines="bigint(coalesce(array_size(lines), 0))",
        n_removed="bigint(coalesce(array_size(lines) - array_size(kept), 0))",
    )
