"""Token counts for every prefix of a text, computed by dynamic programming.

Entry ``n`` of a text's *prefix table* is the token count of its first ``n`` characters when encoded
on their own. This differs from counting the full text's tokens up to that position: truncation
changes the trailing tokens, and a longer prefix can even have fewer tokens.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import vocabulary
from orderloom.llm.frames import text_or_empty, with_struct_fields
from orderloom.llm.tasks import apply_arrow_udf, struct_of, values

_SPACE_RUN = re.compile(f"[{vocabulary.SPACES}][{vocabulary.SPACES}]+")
_LONG_CONTRACTIONS = frozenset(("'re", "'ve", "'ll"))


def count_tokens(
    docs_df: DataFrame, vocabulary_path: str, limit: int, keep_table: bool = False
) -> DataFrame:
    """Add the size of each ``text`` and the truncation point that fits ``limit`` tokens.

    Adds ``n_bytes``, ``n_tokens`` and ``over_limit``, plus ``fitting_chars`` and ``fitting_tokens``
    for the longest prefix within the limit. ``keep_table`` also adds the prefix table as
    ``prefix_tokens``, for later use with ``tokens_in_prefix`` and ``longest_prefix``.

    Each special token in the vocabulary counts as one token. A null text is treated as empty, with
    all counts zero; invalid UTF-8 bytes are read as U+FFFD. All rows are preserved, including
    duplicates, and existing columns with the output names are replaced. No shuffle is required.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative.")
    spark = docs_df.sparkSession
    counter_bc = spark.sparkContext.broadcast(
        PrefixCounter(vocabulary.load(vocabulary_path))
    )

    def count_slice(texts: pa.Array) -> pa.Array:
        tables = [counter_bc.value.table(text) for text in values(texts)]
        totals = np.array([table[-1] for table in tables], np.int64)
        cutoffs = np.array(
            [np.flatnonzero(table <= limit)[-1] for table in tables], np.int64
        )
        extra_fields = (
            {"prefix_tokens": pa.array(tables, pa.list_(pa.int32()))}
            if keep_table
            else {}
        )
        return struct_of(
            n_tokens=totals,
            over_limit=totals > limit,
            fitting_chars=cutoffs,
            fitting_tokens=np.array(
                [table[end] for table, end in zip(tables, cutoffs)], np.int64
            ),
            **extra_fields,
        )

    schema = "n_tokens bigint, over_limit boolean, fitting_chars bigint, fitting_tokens bigint"
    schema += ", prefix_tokens array<int>" if keep_table else ""
    sized_df = docs_df.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    text = F.make_valid_utf8(text_or_empty())
    return with_struct_fields(
        sized_df, apply_arrow_udf(spark, count_slice, schema, text)
    )


def tokens_in_prefix(table: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the full text if shorter."""
    return F.get(table, F.least(F.lit(n_chars), F.size(table) - 1).cast("int"))


def longest_prefix(table: Column, budget: Column | int) -> Column:
    """Return the most leading characters that fit a token budget, or null if it is negative."""
    return F.array_max(
        F.transform(table, lambda count, n_chars: F.when(count <= budget, n_chars))
    )


class PrefixCounter:
    """Builds prefix tables within a task, caching the count deltas of recently seen pieces."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        self.vocabulary = vocab
        longest_first = sorted(vocab.special_strings, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def table(self, text: str) -> np.ndarray:
        sections = self._special.split(text)
        table = np.zeros(len(text) + 1, np.int32)
        offset = 0
        for plain, special in zip(sections[::2], [*sections[1::2], ""]):
            pieces = self.vocabulary.pieces(plain)
            self._fill_plain(table[offset:], plain, pieces)
            offset += len(plain)
            if special:
                self._fill_special(table[offset:], special, pieces[-2:])
                offset += len(special)
        return table

    def _fill_plain(self, table: np.ndarray, text: str, pieces: list[str]) -> None:
        table[1 : len(text) + 1] = table[0] + self._steps_of(pieces).cumsum(
            dtype=np.int32
        )
        # The last space of a run belongs to the next piece, unless the text is truncated there.
        for match in _SPACE_RUN.finditer(text):
            table[match.end()] = (
                table[match.start()] + self._steps_of([match.group()]).sum()
            )

    def _fill_special(
        self, table: np.ndarray, special: str, last_pieces: list[str]
    ) -> None:
        """Fill in the prefix counts for a special token.

        A truncated special token is plain text, which may merge with the preceding pieces.
        """
        base_count = table[0] - self._steps_of(last_pieces).sum()
        for end in range(1, len(special)):
            sections = self._special.split("".join(last_pieces) + special[:end])
            pieces = [
                piece
                for plain in sections[::2]
                for piece in self.vocabulary.pieces(plain)
            ]
            table[end] = base_count + self._steps_of(pieces).sum() + len(sections) // 2
        table[len(special)] = table[0] + 1

    def _steps_of(self, pieces: list[str]) -> np.ndarray:
        """Return the token count delta for each character in ``pieces``."""
        return np.frombuffer(
            b"".join(map(self._piece_steps.__getitem__, pieces)), np.intc
        )

    @cached_property
    def _piece_steps(self) -> vocabulary.BoundedCache:
        return vocabulary.BoundedCache(self._solve)

    def _solve(self, piece: str) -> bytes:
        """Compute the per-character token count deltas of a piece, packed as bytes.

        Of the tokens ending at a given byte, exactly one is compatible with the encoding of the
        preceding text. The prefix up to that byte thus has one more token than the prefix before
        that token.
        """
        compatible = self.vocabulary.compatible
        vocab_size = len(self.vocabulary.tokens)
        latin1_text = piece.encode().decode("latin-1")
        counts, last_tokens, next_pos = [0], [0], 0
        for end_pos, (token_id, length) in self.vocabulary.automaton.iter(latin1_text):
            if end_pos == next_pos:
                start = end_pos + 1 - length
                if not start or compatible[last_tokens[start] * vocab_size + token_id]:
                    counts.append(counts[start] + 1)
                    last_tokens.append(token_id)
                    next_pos += 1
        if len(latin1_text) > len(piece):
            character_ends = accumulate(map(len, map(str.encode, piece)), initial=0)
            counts = [counts[end] for end in character_ends]
        elif piece in _LONG_CONTRACTIONS:
            counts[2] = (
                2  # Without its last letter, the contraction pre-tokenizes into two pieces.
            )
        return array("i", map(sub, counts[1:], counts)).tobytes()
