"""Detect faults in chat transcripts and repair their role sequence at minimum edit cost.

Turns are ordered, classified, and encoded as a signature with one byte per turn. Conversations are range
partitioned and sorted by reversed signature, so that each task builds and solves one branch of the
:class:`SuffixAutomaton`. The edits are then matched to their turns by position. Very long conversations are
split into segments to avoid skew when their rows are sorted or grouped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    project,
)
from candleodds.llm.corpus import TEXT, checkpoint, rebatch_by_bytes
from candleodds.llm.repair_automaton import FORCED_DELETE, EditCosts, SuffixAutomaton
from candleodds.operators.ordered import (
    Scan,
    with_scans,
    previous_non_null,
    running_count,
)
from candleodds.operators.skew import HotGroups
from candleodds.sources.scratch import release_materialized

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal")

# Wrapping the id in a struct makes the key null-safe.
_CONVERSATION_KEY = "struct(conv_id)"
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_REPORT_COLUMNS = ("conversation.conv_id", *COUNT_COLUMNS, "cost", "audit")
_REPAIRED_COLUMNS = {
    "turn": "bigint(position)",
    "role": "IF(edit = 'K', source.role, IF((length - position) % 2 = 1, 'assistant', 'user'))",
    "text": "coalesce(source.text, '')",
    "edit": "edit",
    "source_turn": "source.turn",
}

# With skewed input, signatures are aggregated in two stages, from segments of this many turns.
_TURNS_PER_SEGMENT = 4096


class RepairResult:
    """The fault report and the repaired turns of each conversation."""

    def __init__(self, repairs: DataFrame, classified_turns: DataFrame):
        self._solved = repairs
        self._judged = classified_turns

    @property
    def report(self) -> DataFrame:
        """``conv_id``, the ``COUNT_COLUMNS``, ``cost`` and ``audit`` (the one-letter edit codes in order)."""
        return self._solved.select(*_REPORT_COLUMNS)

    @property
    def turns(self) -> DataFrame:
        """The repaired turns: ``conv_id``, ``turn`` renumbered from 0, ``role``, ``text``, ``edit`` and ``source_turn``."""
        return _apply_edits(self._steps_and_turns()).select(
            "conversation.conv_id", *_REPAIRED_COLUMNS
        )

    def with_digests(self) -> DataFrame:
        """Return the report with ``repaired_sha256``, computed over the :attr:`turns` as ``role:text`` lines.

        SHA-256 is sequential, so a conversation's lines stream through one task, followed by its report row.
        """
        reports = project(
            self._solved, "conversation", report=f"struct({', '.join(_REPORT_COLUMNS)})"
        )
        combined = _apply_edits(
            union_by_name(self._steps_and_turns(), reports).repartition("conversation"),
            "report",
        )
        ordered = combined.sortWithinPartitions("conversation", asc_nulls_last("turn"))
        lines = project(
            ordered,
            "report",
            text=r"binary(concat(IF(turn > 0, '\n', ''), role, ':', text))",
        )
        schema = project(reports, "report", repaired_sha256="string(NULL)").schema
        return lines.mapInArrow(_compute_digests, schema).select(
            "report.*", "repaired_sha256"
        )

    def _steps_and_turns(self) -> DataFrame:
        edits = "arrays_zip(sources, split(replace(audit, 'D'), ''))"
        edits = f"posexplode(CAST({edits} AS array<struct<place: bigint, edit: string>>)) AS (position, step)"
        steps = self._solved.filter("size(sources) > 0").selectExpr(
            "conversation", "size(sources) AS length", edits
        )
        source_turns = project(
            self._judged, "conversation", "place", said="struct(turn, role, text)"
        )
        return union_by_name(
            steps.select("conversation", "length", "position", "step.*"), source_turns
        )


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), expected: DataFrame | None = None
) -> RepairResult:
    """Edit each conversation into an optional system turn followed by user/assistant pairs, or into an empty one.

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``; a role is identified by its first letter. Each row's
    first fault is counted: ``blank`` (only ASCII whitespace), ``duplicate`` (of an earlier role and text)
    or ``truncated`` (not ending in ``.``, ``!`` or ``?``). ``gaps`` counts missing turn numbers, and
    ``illegal`` counts invalid role transitions between adjacent turns.

    The edits are Keep, Rerole, Delete, and Insert an empty turn. Blank and duplicate rows are always
    deleted. Ties in cost are broken by choosing the alphabetically first audit string.

    Rows are ordered by turn, nulls first, then by role and text, so a repeated row is a duplicate. A null
    role or text is treated as empty, and rows with a null id form one conversation. Texts are processed in
    full regardless of length, and other columns are ignored. Empty input gives empty output, except that each
    ``conv_id`` in ``expected`` is always reported, with zero counts if it has no rows.
    """
    if costs.insert <= 0 or min(costs) < 0:
        raise ValueError(
            f"No cost may be negative, and an insertion must cost something: {costs}"
        )
    turns = project(
        df,
        conversation=_CONVERSATION_KEY,
        turn="bigint(turn)",
        role="coalesce(role, '')",
        text=TEXT,
    )
    has_hot_keys = HotGroups(turns, ["conversation"]).rows > 0
    classified_turns = _judged(turns, has_hot_keys)
    signatures = checkpoint(_build_signatures(classified_turns, expected, has_hot_keys))
    # Including the id in the partition key spreads a very common signature over several tasks.
    partitioned = signatures.repartitionByRange(
        "ending", "conversation"
    ).sortWithinPartitions("ending")
    schema = (
        f"{signatures.schema.toDDL()}, cost bigint, audit string, sources array<bigint>"
    )
    repairs = checkpoint(
        partitioned.mapInArrow(partial(_solve_repairs, costs), schema).drop("ending")
    )
    release_materialized(signatures)
    return RepairResult(repairs, classified_turns)


def _judged(turns: DataFrame, has_hot_keys: bool) -> DataFrame:
    """Add each turn's position (``place``), predecessor, ``fault`` and signature ``symbol``, and checkpoint the result."""

    def apply_scans(
        df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
    ) -> DataFrame:
        if has_hot_keys:
            return with_scans(checkpoint(df), keys, order_by, **scans)
        return add_columns(
            df, **{name: scan.over(keys, order_by) for name, scan in scans.items()}
        )

    role_initial = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    ordered = apply_scans(
        add_columns(
            turns,
            initial=role_initial,
            copy="monotonically_increasing_id()" if has_hot_keys else "0",
        ),
        ["conversation"],
        ["turn", "role", "text", "copy"],
        place=running_count(),
        initial_before=previous_non_null("initial"),
        turn_before=previous_non_null("turn"),
    )
    hashed = add_columns(ordered, content="unhex(sha2(text, 256))")
    counted = apply_scans(
        hashed,
        ["conversation", "role", "content"],
        ["place"],
        occurrence=running_count(),
    )
    fault = (
        f"CASE WHEN text NOT RLIKE r'[^{_WHITESPACE_CHARS}]' THEN 'blank' WHEN occurrence > 1 THEN 'duplicate' "
        rf"WHEN text NOT RLIKE r'[.!?][{_WHITESPACE_CHARS}]*+\z' THEN 'truncated' END"
    )
    symbol = f"CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '{FORCED_DELETE}' END"
    classified_turns = add_columns(add_columns(counted, fault=fault), symbol=symbol)
    return checkpoint(classified_turns.drop("copy", "content", "occurrence"))


def _build_signatures(
    classified_turns: DataFrame, expected: DataFrame | None, has_hot_keys: bool
) -> DataFrame:
    """Aggregate each conversation into its ``COUNT_COLUMNS`` and its reversed signature, ``ending``."""
    partials = project(
        classified_turns,
        *("conversation", "place"),
        gaps="IF(turn > turn_before, try_subtract(turn - 1, turn_before), 0)",
        **{fault: f"int(fault = '{fault}')" for fault in FAULT_TYPES},
        illegal="int(concat(initial_before, initial) NOT IN ('su', 'ua', 'au'))",
        ending="symbol",
    )
    aggregations = {name: f"coalesce(try_sum({name}), 0)" for name in COUNT_COLUMNS}
    aggregations["ending"] = (
        "array_join(sort_array(collect_list(struct(place, ending)), false).ending, '')"
    )
    if has_hot_keys:
        partials = aggregate(
            add_columns(partials, piece=f"place DIV {_TURNS_PER_SEGMENT}"),
            ["conversation", "piece"],
            **aggregations,
        )
        partials = partials.withColumnRenamed("piece", "place")
    if expected is not None:
        partials = union_by_name(
            partials, project(expected, conversation=_CONVERSATION_KEY).distinct()
        )
    return aggregate(partials, ["conversation"], **aggregations)


def _solve_repairs(
    costs: EditCosts, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``cost``, ``audit`` and ``sources`` (each repaired turn's source position, negative for insertions)."""
    automaton = SuffixAutomaton(costs)

    @lru_cache(maxsize=1)
    def repair(reversed_signature: str) -> tuple[int, str, list[int]]:
        cost, audit = automaton.repair(reversed_signature)
        steps = enumerate(
            zip(audit, accumulate(int(edit != "I") for edit in audit), strict=True), 1
        )
        return (
            cost,
            audit,
            [
                -step if edit == "I" else position
                for step, (edit, position) in steps
                if edit != "D"
            ],
        )

    for batch in filter(len, batches):
        cost, audit, sources = zip(
            *map(repair, batch["ending"].to_pylist()), strict=True
        )
        batch = batch.append_column("cost", pa.array(cost)).append_column(
            "audit", pa.array(audit)
        )
        yield batch.append_column("sources", pa.array(sources, pa.list_(pa.int64())))


def _apply_edits(steps_and_turns: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Match each edit step to its source turn by position. Roles alternate backwards from the final assistant turn."""
    matched = add_columns(
        steps_and_turns,
        source="first(said, true) OVER (PARTITION BY conversation, place)",
    )
    return project(
        matched.filter("said IS NULL"),
        "conversation",
        *passthrough_columns,
        **_REPAIRED_COLUMNS,
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash sorted lines incrementally, so that a whole conversation never has to fit in memory."""
    hasher = hashlib.sha256()
    for batch in rebatch_by_bytes(batches):
        digests = []
        is_report = batch["report"].is_valid()
        for line, ends_conversation in zip(
            batch["text"].to_pylist(), is_report.to_pylist(), strict=True
        ):
            if ends_conversation:
                digests.append(hasher.hexdigest())
                hasher = hashlib.sha256()
            else:
                hasher.update(line)
        reports = batch["report"].filter(is_report)
        yield pa.record_batch(
            {"report": reports, "repaired_sha256": pa.array(digests, pa.string())}
        )
