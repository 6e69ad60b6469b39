"""Near-duplicate detection on word shingles, using SetSketch registers as MinHash signatures.

1. Texts with the same word sequence collapse into one *node*, so duplicates are never compared.
2. Nodes that match on a band of registers share an LSH bucket, where each is paired only with the
   bucket's centre node.
3. Each pair's Jaccard similarity is estimated from the registers by maximum likelihood. Pairs that
   may meet the threshold are verified on the full shingle sets. The verified pairs are the edges
   used to compute connected components.
4. If a bucket's other members still span several components, an exact prefix filter finds candidate
   pairs that could merge them. Step 3 is run on those, starting with a few candidates per node.

This gives the same components as comparing all pairs in every bucket, without generating them all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import components, prefix_filter, setsketch, words
from orderloom.llm.frames import (
    join_skewed,
    select_one_row_per_key,
    row_key,
    stored,
    text_or_empty,
)
from orderloom.llm.tasks import apply_arrow_udf, struct_of, values


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. ``percent`` is the Jaccard threshold for near-duplicates.

    With the default bands, the LSH false negative rate is one in a million for pairs at exactly 75%
    similarity, and two in a billion at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 51
    band_registers: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_estimate(self) -> float:
        """The cutoff for exact verification: the threshold minus six worst-case standard errors."""
        return self.percent / 100 - 3 / math.sqrt(self.registers)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length
    forms a single shingle. Null texts and texts without words never match.

    ``component_id`` is the smallest id in the connected component, and that row is kept. Null ids
    sort last. Duplicate rows get the same result, while rows that share only an id are evaluated
    separately. Columns other than doc_id and text are ignored.
    """
    clustered = _with_component_representative(docs, similarity)
    representative_id = F.col("first.key.doc_id")
    return clustered.select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        representative_id.alias("component_id"),
        representative_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``."""
    clustered = _with_component_representative(docs, similarity)
    representative_keys = clustered.filter(F.col("key") == F.col("first.key")).select(
        "key"
    )
    return select_one_row_per_key(docs, row_key(), representative_keys)


def _with_component_representative(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    sketch = apply_arrow_udf(
        docs.sparkSession,
        partial(_sketch, similarity=similarity),
        "size bigint, wording binary, registers binary",
        F.col("text"),
    )
    sketches = texts.select("key", sketch.alias("sketch")).select("key", "sketch.*")
    sketches = stored(sketches.withColumn("node", F.monotonically_increasing_id()))

    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    non_empty = sketches.filter(F.col("size") > 0)
    empty = sketches.filter(F.col("size") == 0)
    nodes = stored(
        non_empty.groupBy("wording", "size", "registers").agg(
            F.min("node").alias("node"),
            F.min(sort_key).alias("first"),
            F.count("*").alias("rows"),
        )
    )
    roots = _find_roots(nodes, texts, similarity)
    assignments = stored(components.with_component(nodes.drop("registers"), roots))
    representatives = assignments.groupBy("component").agg(
        F.min("first").alias("first")
    )
    assignments = assignments.select("component", "wording", "rows")
    digest_lookup = stored(
        join_skewed(assignments, representatives, ["component"], ["wording"])
    )
    clustered = join_skewed(
        non_empty, digest_lookup, ["wording"], ["node"], counted_in="rows"
    )
    return clustered.select("key", "size", "first").union(
        empty.select("key", "size", sort_key)
    )


def _find_roots(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = _bucket_members(nodes, similarity)
    bucketed_nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    bucketed_nodes = bucketed_nodes.select("first.key", "node", "size", "registers")
    candidates = stored(
        texts.dropDuplicates(["key"]).join(bucketed_nodes, "key").drop("key")
    )

    non_centres = members.filter(F.col("node") != F.col("centre"))
    centre_pairs = non_centres.select("node", "centre").distinct()
    verify_pairs = partial(_verify_pairs, candidates=candidates, similarity=similarity)
    roots = components.find_component_roots(verify_pairs(centre_pairs))

    assignments = stored(
        components.with_component(non_centres.select("bucket", "node"), roots)
    )
    bucket_status = assignments.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("open")
    )
    unresolved = join_skewed(
        assignments, bucket_status.filter("open"), ["bucket"], ["node"]
    )
    unresolved = candidates.join(
        unresolved.select("node", "component").distinct(), "node"
    )
    shingles = apply_arrow_udf(
        nodes.sparkSession,
        partial(_shingle_lists, length=similarity.shingle_words),
        "array<bigint>",
        F.col("text"),
    )
    sets = stored(unresolved.select("node", "component", shingles.alias("elements")))
    return prefix_filter.merge_similar_components(
        sets, roots, similarity.percent, verify_pairs
    )


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (bucket, node, centre) for every LSH bucket with more than one node.

    The centre is the member with the most collisions across all its buckets. This is typically the
    original of a group of edited copies, or the text that adds the least to a shared passage.
    """
    band_bytes = similarity.band_registers * setsketch.REGISTER_DTYPE.itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1))).alias("band")
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = nodes.select("node", "registers", band).select(
        "node", bucket.alias("bucket")
    )
    shared_buckets = stored(banded.groupBy("bucket").count().filter(F.col("count") > 1))

    collision_count = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    members = join_skewed(
        banded, shared_buckets, ["bucket"], ["node"], counted_in="count"
    )
    members = stored(members.select("bucket", "node", collision_count.alias("company")))
    centre = F.max_by("node", F.struct("company", "node")).alias("centre")
    centres = members.groupBy("bucket").agg(centre)
    return stored(join_skewed(members.drop("company"), centres, ["bucket"], ["node"]))


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold, joining texts only where the estimate is high."""
    spark = pairs.sparkSession
    sketches = _join_pair_columns(
        stored(pairs.toDF("a", "b")), candidates, "registers", "size"
    )
    input_cols = map(
        F.col, ("of_a.registers", "of_b.registers", "of_a.size", "of_b.size")
    )
    estimate = apply_arrow_udf(spark, _estimate_similarity, "double", *input_cols)
    likely_pairs = stored(
        sketches.filter(estimate >= similarity.least_estimate).select("a", "b")
    )

    is_match = apply_arrow_udf(
        spark,
        partial(_meets_jaccard_threshold, similarity=similarity),
        "boolean",
        F.col("of_a.text"),
        F.col("of_b.text"),
    )
    return (
        _join_pair_columns(likely_pairs, candidates, "text")
        .filter(is_match)
        .select("a", "b")
    )


def _join_pair_columns(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    for side, other_side in ("ab", "ba"):
        attributes = nodes.select(
            F.col("node").alias(side), F.struct(*columns).alias(f"of_{side}")
        )
        pairs = join_skewed(pairs, attributes, [side], [other_side])
    return pairs


def _shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text. Texts must already be lowercased."""
    tokens = words.split(texts)
    padding = np.where(tokens.counts > 0, np.maximum(length - tokens.counts, 0), 0)
    padded = np.insert(tokens.hashes(), np.repeat(tokens.counts.cumsum(), padding), 0)
    shingles = words.hash_ngrams(padded, tokens.counts + padding, length)
    ends = np.searchsorted(shingles.owners, np.arange(1, len(texts)))
    sorted_hashes = map(np.sort, np.split(shingles.hashes, ends))
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def _shingle_lists(texts: pa.Array, length: int) -> pa.Array:
    sets = _shingle_sets([text.lower() for text in values(texts)], length)
    return pa.array([hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64()))


def _sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    normalized = [b" ".join(text.lower().split()) for text in values(texts)]
    sets = _shingle_sets(normalized, similarity.shingle_words)
    sizes = np.array([len(hashes) for hashes in sets], np.int64)
    sketches = setsketch.sketch(np.concatenate(sets), sizes, similarity.registers)
    return struct_of(
        size=sizes,
        wording=pa.array(
            [blake2b(text, digest_size=16).digest() for text in normalized]
        ),
        registers=pa.array([row.tobytes() for row in sketches]),
    )


def _estimate_similarity(left: pa.Array, right: pa.Array, *sizes: pa.Array) -> pa.Array:
    sketches = (
        np.frombuffer(b"".join(values(side)), setsketch.REGISTER_DTYPE).reshape(
            len(side), -1
        )
        for side in (left, right)
    )
    return pa.array(
        setsketch.estimate_jaccard(*sketches, *(side.to_numpy() for side in sizes))
    )


def _meets_jaccard_threshold(
    left: pa.Array, right: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    def to_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        tokens = text.lower().split()
        return set(zip(*(tokens[i:] for i in range(similarity.shingle_words)))) or {
            tuple(tokens)
        }

    def is_match(a: set, b: set) -> bool:
        overlap = len(a & b)
        return 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)

    return pa.array(
        map(is_match, map(to_shingles, values(left)), map(to_shingles, values(right)))
    )
