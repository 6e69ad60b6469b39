"""Convert chat logs into training text using only DataFrame functions.

A log that records a conversation on every request also contains all of its earlier snapshots. A
rolling hash over the turns identifies those snapshots, and only conversations that are not a prefix
of another are rendered.

Conversations are processed in chunks (the ``part`` column): bounded ranges of turn numbers that
exchange only aggregates. A conversation therefore never has to fit into a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import stored, text_or_empty, with_struct_fields
from orderloom.runtime.scaling import broadcast_if_small

TURNS_PER_CHUNK = 1000
UNKNOWN_ROLE = "unknown"

_DIGEST_BYTES = 16
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns contribute to the loss."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Deduplicate and render conversations from (conv_id, turn, role, text) rows.

    A conversation is dropped if its ordered roles and texts are a prefix of a longer one. Among
    identical conversations, the smallest id is kept. Returns one row per conversation and ``part``,
    numbered from 0. A new part starts whenever the turn number reaches a multiple of
    ``part_turns``, or sooner if duplicate turn numbers would make it larger than that. The other
    columns are n_turns, text and ``learned_spans``: the zero-based, end-exclusive character offsets
    of each ``learned_role`` text, including its closing delimiter.

    Null text is treated as empty and a null role as "unknown". Null turn numbers sort last, and
    ties are broken by role and then by the text's SHA-256. Duplicate rows count once. Turns with a
    null conv_id form one conversation. Other columns are ignored.
    """
    chunk_key = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(2**63 - 1))
    turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("chat"),
        chunk_key.alias("run"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty().alias("text"),
    )
    turns = _split_oversized_chunks(turns, part_turns)
    by_chunk = turns.groupBy("chat", "run")
    turn = F.struct("turn", "role", "text")

    sort_keys = F.sort_array(F.collect_set(_turn_sort_key(turn)))
    chunks = _with_prefix_hashes(stored(by_chunk.agg(sort_keys["said"].alias("said"))))
    deduped = stored(
        chunks.select("chat", "run", "part").join(
            _drop_prefix_conversations(chunks), "chat"
        )
    )

    chunk_turns = by_chunk.agg(F.collect_set(turn).alias("turns")).join(
        deduped, ["chat", "run"]
    )
    rendered = F.transform("turns", lambda turn: _render_turn(turn, template))
    return chunk_turns.withColumn("turns", _sort_turns(F.col("turns"))).select(
        "chat.conv_id",
        F.col("part").cast("int"),
        F.size("turns").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _loss_spans(F.col("turns"), template).alias("learned_spans"),
    )


def _split_oversized_chunks(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split chunks that are oversized due to duplicate or null turn numbers, preserving order."""
    turn_count = F.count_distinct(F.xxhash64("turn", "role", "text")).alias("count")
    oversized = (
        turns.groupBy("chat", "run").agg(turn_count).filter(F.col("count") > part_turns)
    )
    with_counts = turns.join(
        broadcast_if_small(stored(oversized)), ["chat", "run"], "left"
    )

    prefix_len = F.ceil(F.log(16.0, F.col("count") / part_turns)).cast("int")
    split_key = F.struct(
        F.isnull("turn"), "turn", "role", F.left(F.sha2("text", 256), prefix_len)
    )
    chunk_key = F.struct("run", F.when(F.isnotnull("count"), split_key).alias("piece"))
    rekeyed = with_counts.withColumn("run", chunk_key).drop("count")
    # Make all fields nullable, as in a checkpointed table, so joins on "run" need no extra shuffle.
    return rekeyed.withColumn(
        "run", F.col("run").cast(rekeyed.schema["run"].dataType.simpleString())
    )


def _turn_sort_key(turn: Column) -> Column:
    """Build a turn's sort key. Its ``said`` field holds the role and a digest of the text."""
    digest = F.substring(F.unhex(F.sha2(turn["text"], 256)), 1, _DIGEST_BYTES)
    content = F.struct(turn["role"].alias("role"), digest.alias("digest"))
    number = turn["turn"]
    return F.struct(
        F.isnull(number).alias("is_last"), number.alias("turn"), content.alias("said")
    )


def _sort_turns(turns: Column) -> Column:
    """Sort an array of turns. Digests are incompressible, so they are recomputed, not shuffled."""
    keyed = F.transform(
        turns, lambda turn: F.struct(_turn_sort_key(turn), turn.alias("whole"))
    )
    return F.sort_array(keyed)["whole"]


def _with_prefix_hashes(chunks: DataFrame) -> DataFrame:
    """Number the chunks and add ``prefixes``: 128-bit prefix hashes before and after each turn.

    A prefix hash is the XOR of its turns' hashes, each keyed by the turn's position.
    """

    def hash_turn(content: Column, index: Column) -> Column:
        return _build_hash_struct(
            lambda half: F.xxhash64(F.lit(half), F.col("offset") + index, content)
        )

    def xor_hashes(a: Column, b: Column) -> Column:
        return _build_hash_struct(lambda half: a[half].bitwiseXOR(b[half]))

    def append_prefix_hash(acc: Column, turn_hash: Column) -> Column:
        return F.array_append(acc, xor_hashes(F.element_at(acc, -1), turn_hash))

    with_sizes = chunks.withColumns({"part": F.lit(1), "offset": F.size("said")})
    hashed = _with_preceding_totals(with_sizes, F.sum, "part", "offset")
    hashed = hashed.withColumn("own", F.transform("said", hash_turn))
    chunk_hash = F.aggregate(
        "own", _build_hash_struct(lambda _: F.lit(0).cast("bigint")), xor_hashes
    )
    cumulative = _with_preceding_totals(
        with_struct_fields(hashed, chunk_hash), F.bit_xor, *_HASH_HALVES
    )
    prefixes = F.aggregate(
        "own", F.array(_build_hash_struct(F.col)), append_prefix_hash
    )
    return cumulative.select("chat", "run", "part", prefixes.alias("prefixes"))


def _build_hash_struct(field_fn: Callable[[str], Column]) -> Column:
    return F.struct(*(field_fn(half).alias(half) for half in _HASH_HALVES))


def _with_preceding_totals(
    chunks: DataFrame, agg_fn: Callable[[str], Column], *columns: str
) -> DataFrame:
    """Replace the given columns with their aggregates over the conversation's preceding chunks.

    The first chunk gets zeros, so only the later chunks of long conversations are joined back.
    """
    preceding = (
        Window.partitionBy("chat")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = chunks.select(
        "chat", "run", *(agg_fn(name).over(preceding).alias(name) for name in columns)
    )
    non_null_totals = broadcast_if_small(stored(totals.dropna(subset=columns)))
    return (
        chunks.drop(*columns)
        .join(non_null_totals, ["chat", "run"], "left")
        .fillna(0, columns)
    )


def _drop_prefix_conversations(chunks: DataFrame) -> DataFrame:
    """Return one key per distinct conversation that is not a prefix of a longer one.

    Both sides of the anti-join are deduplicated by hash, so common prefixes cause no skew.
    """
    end_hashes = chunks.select(
        "chat", "part", F.element_at("prefixes", -1).alias("hash")
    )
    full_hashes = end_hashes.groupBy("chat").agg(F.max_by("hash", "part").alias("hash"))
    min_chat = F.min_by("chat", F.struct(F.isnull("chat.conv_id"), "chat")).alias(
        "chat"
    )
    proper_prefix = F.explode(F.slice("prefixes", 1, F.size("prefixes") - 1))
    prefix_hashes = chunks.select(proper_prefix.alias("hash")).distinct()
    return (
        full_hashes.groupBy("hash")
        .agg(min_chat)
        .join(prefix_hashes, "hash", "left_anti")
        .select("chat")
    )


def _render_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.before_text)
    )


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        _render_turn_header(turn, template), turn["text"], F.lit(template.after_text)
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(_render_turn_header(turn, template))
        end = acc["end"] + F.length(_render_turn(turn, template))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.learned_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("end"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])
