"""Byte-level BPE encoding (longest match with backtracking) and decoding.

Token ids are packed as little-endian unsigned 32-bit integers into one binary value per text, which
a training loader can memory-map directly. ``unpack_token_ids`` unpacks them for use in Spark.
"""

from __future__ import annotations

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import vocabulary
from orderloom.llm.frames import text_or_empty, with_struct_fields
from orderloom.llm.tasks import apply_arrow_udf, struct_of, values

_ID_BYTES = 4


def encode(
    docs: DataFrame, vocabulary_path: str, and_decode: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` and add ``token_ids`` and ``n_tokens``, without a shuffle.

    Special tokens are treated as plain text. Null or empty text yields no tokens, and invalid UTF-8
    is replaced with U+FFFD. If ``and_decode`` is set, the ids are also decoded in the same pass
    into the binary column ``decoded``. All rows are preserved, including duplicates; existing
    columns with the same name as an output column are overwritten.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        Codec(vocabulary.load(vocabulary_path))
    )

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids = pa.array(map(codec.value.encode, values(texts)), pa.binary())
        counts = pc.binary_length(ids).to_numpy().astype(np.int64) // _ID_BYTES
        decoded = {"decoded": codec.value.decode(ids)} if and_decode else {}
        return struct_of(token_ids=ids, n_tokens=counts, **decoded)

    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded binary" if and_decode else ""
    )
    text = F.make_valid_utf8(text_or_empty())
    return with_struct_fields(
        docs, apply_arrow_udf(docs.sparkSession, encode_slice, schema, text)
    )


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, overwriting it if present.

    The result is null if the ids are null, truncated or include an out-of-vocabulary id.
    """
    spark = encoded.sparkSession
    codec = spark.sparkContext.broadcast(Codec(vocabulary.load(vocabulary_path)))
    ids = F.when(F.length("token_ids") % _ID_BYTES == 0, F.col("token_ids"))
    decoded = apply_arrow_udf(
        spark, lambda packed: codec.value.decode(packed), "binary", ids
    )
    return encoded.withColumn("decoded", decoded)


def unpack_token_ids(token_ids: Column) -> Column:
    """Unpack binary token ids into an array of integers."""

    def parse_uint32(hex_digits: Column) -> Column:
        big_endian = F.concat(
            *(F.substring(hex_digits, start, 2) for start in (7, 5, 3, 1))
        )
        return F.conv(big_endian, 16, 10).cast("bigint")

    return F.transform(
        F.regexp_extract_all(F.hex(token_ids), F.lit(".{8}"), 0), parse_uint32
    )


class Codec:
    """BPE encoder and decoder used within a task. Caches the token ids of recent pieces."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        self.vocabulary = vocab

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._piece_ids.__getitem__, self.vocabulary.pieces(text)))

    def decode(self, packed: pa.Array) -> pa.Array:
        rows = values(packed.fill_null(b""))
        ids = np.frombuffer(b"".join(rows), "<u4")
        tokens = self._token_bytes.take(
            pa.array(ids, mask=ids >= len(self._token_bytes))
        )
        offsets = pa.array(np.cumsum([0, *map(len, rows)]) // _ID_BYTES, pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=packed.is_null()), b""
        )

    @cached_property
    def _piece_ids(self) -> vocabulary.BoundedCache:
        return vocabulary.BoundedCache(self._backtrack)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array([token.encode("latin-1") for token in self.vocabulary.tokens])

    @cached_property
    def _next_shorter(self) -> list[int | None]:
        """For each token, the id of its longest proper prefix in the vocabulary, or None."""
        ids = self.vocabulary.ids

        def find_longest_prefix(token: str) -> int | None:
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            return next((ids[prefix] for prefix in prefixes if prefix in ids), None)

        return [find_longest_prefix(token) for token in self.vocabulary.tokens]

    def _backtrack(self, piece: str) -> bytes:
        """Encode a piece by taking the longest compatible token, backtracking when there is none.

        The selected tokens are always the BPE encoding of the bytes consumed so far, so each
        position is reached by only one path, at most once. Runtime is linear in the piece length.
        """
        tokens = self.vocabulary.tokens
        compatible = self.vocabulary.compatible
        next_shorter = self._next_shorter
        vocab_size = len(tokens)
        latin1_piece = piece.encode().decode("latin-1")
        longest_match = [None] * (len(latin1_piece) + 1)
        for last_pos, (token_id, length) in self.vocabulary.automaton.iter(
            latin1_piece
        ):
            longest_match[last_pos + 1 - length] = token_id

        token_ids = []
        pos = 0
        end = len(latin1_piece)
        token_id = longest_match[0]
        while pos < end:
            if token_id is None:
                popped_id = token_ids.pop()
                pos -= len(tokens[popped_id])
                token_id = next_shorter[popped_id]
            elif not token_ids or compatible[token_ids[-1] * vocab_size + token_id]:
                token_ids.append(token_id)
                pos += len(tokens[token_id])
                token_id = longest_match[pos]
            else:
                token_id = next_shorter[token_id]
        return struct.pack(f"<{len(token_ids)}I", *token_ids)
