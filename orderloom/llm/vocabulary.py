"""Byte-level BPE vocabularies: file loading, pre-tokenization and token pair compatibility.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on its
own, yields the same two tokens. Both the encoder and the token counter rely on this property.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
from collections.abc import Callable, Sequence
from functools import cache, cached_property
from itertools import groupby
from pathlib import Path

import ahocorasick
import tokenizers

# Unicode White_Space characters, for use inside a regex character class.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_BYTE_VOCAB_SIZE = 256
_BMP_SIZE = 0x10000
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_MAX_CACHED_PAIRS = 500_000
_MAX_CACHED_CHARS = 6_000_000


class BoundedCache(dict):
    """Memoizes ``compute``, evicting all entries once the total key weight exceeds ``capacity``."""

    def __init__(
        self,
        compute: Callable,
        capacity: int = _MAX_CACHED_CHARS,
        weigh: Callable = len,
    ):
        self.compute = compute
        self.capacity = capacity
        self.weigh = weigh
        self.weight = 0

    def __missing__(self, key):
        if self.weight > self.capacity:
            self.clear()
            self.weight = 0
        self.weight += self.weigh(key)
        value = self[key] = self.compute(key)
        return value


class Vocabulary:
    """Tokens indexed by ID, each stored as Latin-1 text with one character per byte.

    Single-byte tokens come first; the remaining IDs follow BPE merge order.
    """

    def __init__(self, tokens: Sequence[str], special_strings: Sequence[str] = ()):
        if sorted(tokens[:_BYTE_VOCAB_SIZE]) != list(map(chr, range(_BYTE_VOCAB_SIZE))):
            raise ValueError(
                "A byte-level vocabulary starts with the 256 single bytes."
            )
        self.tokens = list(tokens)
        self.special_strings = tuple(special_strings)
        self.ids = {token: token_id for token_id, token in enumerate(tokens)}
        self._patterns = _split_pattern(_BMP_SIZE), _split_pattern(sys.maxunicode + 1)
        self.halves: list[tuple[int, int] | None] = [None] * _BYTE_VOCAB_SIZE
        for token_id in range(_BYTE_VOCAB_SIZE, len(tokens)):
            self.halves.append(self._last_merge(token_id))

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize text into pieces. Tokens never cross a piece boundary."""
        has_non_bmp = not text.isascii() and _NON_BMP_PATTERN.search(text) is not None
        return self._patterns[has_non_bmp].findall(text)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that finds all tokens in Latin-1 text.

        Matches are (end index, (ID, length)), ordered by end index and then longest first.
        """
        automaton = ahocorasick.Automaton()
        for token_id, token in enumerate(self.tokens):
            automaton.add_word(token, (token_id, len(token)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def compatible(self) -> BoundedCache:
        """Cache of whether two tokens can be adjacent, keyed by ``left * len(tokens) + right``."""
        size = len(self.tokens)
        return BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, size), size),
            _MAX_CACHED_PAIRS,
            lambda _: 1,
        )

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge with an ID below ``rank_limit`` crosses the token boundary.

        Merges next to the boundary are undone in reverse order. A cross-boundary merge takes
        precedence if it comes before the one just undone; ties go to the leftmost merge.
        """
        tokens = self.tokens
        ids = self.ids
        merge_pairs = self.halves
        while ids.get(tokens[left] + tokens[right], rank_limit) >= rank_limit:
            if left < _BYTE_VOCAB_SIZE and right < _BYTE_VOCAB_SIZE:
                return True
            if left > right:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                rank_limit = right + 1
                right = merge_pairs[right][0]
        return False

    def _last_merge(self, token_id: int) -> tuple[int, int]:
        token = self.tokens[token_id]
        for pos in range(1, len(token)):
            left = self.ids.get(token[:pos], token_id)
            right = self.ids.get(token[pos:], token_id)
            if (
                left < token_id
                and right < token_id
                and self._stay_apart(left, right, token_id)
            ):
                return left, right
        raise ValueError(f"Token {token_id} is not a merge of two earlier tokens.")


def resolve_vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` rank file or the ``.json`` file of a byte-level BPE tokenizer."""
    file = Path(path)
    if file.suffix == ".json":
        return _from_json(json.loads(file.read_bytes()))
    if file.suffix != ".tiktoken":
        raise ValueError(f"{path} is neither a .tiktoken nor a .json vocabulary.")
    lines = map(bytes.split, file.read_bytes().splitlines())
    tokens_by_rank = {
        int(rank): base64.b64decode(token).decode("latin-1") for token, rank in lines
    }
    return Vocabulary(_order_by_id(tokens_by_rank))


def _from_json(tokenizer: dict) -> Vocabulary:
    model = tokenizer["model"]
    added_tokens = tokenizer["added_tokens"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    if (
        tokenizer["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normaliser, is supported."
        )

    # This format maps unprintable bytes to consecutive code points starting at U+0100.
    unprintable = [
        byte
        for byte in range(_BYTE_VOCAB_SIZE)
        if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, _BYTE_VOCAB_SIZE))
    special_tokens = [token["content"] for token in added_tokens]
    ids = model["vocab"]
    tokens = {
        ids[token]: token.translate(byte_decoder)
        for token in ids.keys() - special_tokens
    }
    vocabulary = Vocabulary(_order_by_id(tokens), special_tokens)
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    if [(ids[left], ids[right]) for left, right in merges] != vocabulary.halves[
        _BYTE_VOCAB_SIZE:
    ]:
        raise ValueError(
            "The ids of the vocabulary are not in the order of its merges."
        )
    return vocabulary


def _order_by_id(tokens: dict[int, str]) -> list[str]:
    if tokens.keys() != set(range(len(tokens))):
        raise ValueError("The ids of the vocabulary have gaps.")
    return [tokens[token_id] for token_id in range(len(tokens))]


@cache
def _split_pattern(codepoint_limit: int) -> re.Pattern:
    """Compile the byte-level BPE pre-tokenizer regex for code points below ``codepoint_limit``.

    Character classes within the Basic Multilingual Plane compile to bitmaps and match several
    times faster.
    """
    letters = _build_char_class(r"\P{L}+", codepoint_limit)
    digits = _build_char_class(r"\P{N}+", codepoint_limit)
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{SPACES}{letters}{digits}]+"
        f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


def _build_char_class(exclude_pattern: str, codepoint_limit: int) -> str:
    """Return the characters not matched by ``exclude_pattern`` as character class ranges.

    Uses the tokenizers library's own Unicode tables. Python's are from a different Unicode version
    and would split recently added letters differently.
    """
    remove_excluded = tokenizers.normalizers.Replace(
        tokenizers.Regex(exclude_pattern), ""
    ).normalize_str
    chars = []
    for start in range(0, codepoint_limit, _BMP_SIZE):
        plane = (
            code
            for code in range(start, start + _BMP_SIZE)
            if not 0xD800 <= code <= 0xDFFF
        )
        chars += remove_excluded("".join(map(chr, plane)))
    ranges = groupby(enumerate(chars), lambda item: ord(item[1]) - item[0])
    return "".join(
        f"{run[0][1]}-{run[-1][1]}" for run in (list(run) for _, run in ranges)
    )
