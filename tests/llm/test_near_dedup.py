"""Tests for near-duplicate detection against an all-pairs reference.

Also covers the underlying connected components, prefix filter and SetSketch implementations.
"""

import random
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import components, near_dedup, prefix_filter, setsketch
from orderloom.runtime.workspace import create_small_df
from tests.llm.texts import (
    documents,
    replace_random_words,
    sorted_rows,
    edge_case_rows,
    generate_text,
)


def generate_near_duplicate_rows():
    original = generate_text(100, "original")
    boilerplate = generate_text(60, "boilerplate")
    edit_chain = [generate_text(120, "chain")]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    texts = [
        original,
        original.upper().replace(" ", "\n"),
        *[replace_random_words(original, 1 + seed % 4, seed) for seed in range(90)],
        *[f"{boilerplate} {generate_text(5 + seed % 30, seed)}" for seed in range(90)],
        *edit_chain,
        # A Jaccard similarity of 3/4 exactly meets the threshold; 5/7 falls below it.
        *(
            "a b c d e f g",
            "a b c d e f g h",
            "i j k l m n o p q",
            "i j k l m n o p q r s",
        ),
        *("two words", "TWO  words", "two words more", "É", "é"),
        *("so " * 6, "so " * 60, "so " * 4),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(), (None, original)]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def is_near_duplicate(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_near_dedup(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    for i, members in find_connected_components(range(len(rows)), edges).items():
        canonical_id = min(
            {rows[member][0] for member in members} - {None}, default=None
        )
        yield rows[i][0], len(shingle_sets[i]), canonical_id, rows[i][0] == canonical_id


def test_components_match_brute_force(spark):
    result_df = near_dedup.find_near_duplicates(
        documents(spark, generate_near_duplicate_rows())
    )
    assert sorted_rows(result_df.collect()) == sorted_rows(
        brute_force_near_dedup(generate_near_duplicate_rows())
    )


def test_keeps_one_full_row_per_component(spark):
    text = generate_text(100, "text")
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            (3, text),
            (2, replace_random_words(text, 1, 0)),
            (None, text),
        ],
    )
    deduped_df = near_dedup.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {*edge_case_rows(), (2, replace_random_words(text, 1, 0))}
    assert sorted_rows(row[:2] for row in deduped_df.collect()) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert not near_dedup.find_near_duplicates(documents(spark, [])).collect()


def test_finds_component_roots_in_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 900))]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)]
    component_by_node = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = components.find_component_roots(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted_rows(roots) == sorted_rows(
        (n, min(members))
        for n, members in component_by_node.items()
        if n > min(members)
    )


def run_prefix_filter(spark, sets):
    """Run the prefix filter and return the component roots and the candidate pairs it checked."""
    candidate_pairs = set()

    def verify_pairs(pairs_df):
        pairs = set(map(tuple, pairs_df.collect()))
        candidate_pairs.update(pairs)
        edges = [(a, b) for a, b in pairs if is_near_duplicate(sets[a], sets[b])]
        return create_small_df(spark, edges, "a bigint, b bigint")

    rows = [(node, node, sorted(elements)) for node, elements in enumerate(sets)]
    sets_df = create_small_df(
        spark, rows, "node bigint, component bigint, elements array<bigint>"
    )
    empty_roots_df = create_small_df(spark, [], "node bigint, root bigint")
    return (
        prefix_filter.merge_similar_components(
            sets_df, empty_roots_df, 75, verify_pairs
        ).collect(),
        candidate_pairs,
    )


def test_prefix_filter_matches_brute_force_and_ignores_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(prefix_filter, "LAST_ROUND_PAIRS", 0)
    rng = random.Random(2)
    sets = [set(rng.sample(range(22), rng.randint(1, 12))) for _ in range(700)]
    sets += [
        {*range(100, 150), *range(100 * n, 100 * n + 20)} for n in range(700, 1400)
    ]
    roots, candidate_pairs = run_prefix_filter(spark, sets)
    edges = [
        (a, b)
        for a, b in combinations(range(700), 2)
        if is_near_duplicate(sets[a], sets[b])
    ]
    component_by_node = find_connected_components(range(700), edges)
    assert sorted_rows(roots) == sorted_rows(
        (n, min(members))
        for n, members in component_by_node.items()
        if n > min(members)
    )
    assert max(map(max, candidate_pairs)) < 700


def test_large_cluster_generates_few_candidate_pairs_per_node(spark):
    roots, candidate_pairs = run_prefix_filter(
        spark, [{*range(20), 100 + node} for node in range(2000)]
    )
    assert sorted_rows(roots) == sorted_rows((node, 0) for node in range(1, 2000))
    assert len(candidate_pairs) < 2 * prefix_filter.PARTNER_GROWTH * 2000


def build_sketches(sets, num_registers=255):
    return setsketch.sketch(
        np.concatenate(sets),
        np.array([len(elements) for elements in sets]),
        num_registers,
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(3).integers(2**64, size=500, dtype=np.uint64)
    left, right, empty, union = build_sketches(
        [elements[:300], elements[200:], elements[:0], elements]
    )
    assert (setsketch.merge(setsketch.merge(left, right), empty) == union).all()


@pytest.mark.parametrize(
    ("common", "left", "right"), [(300, 50, 50), (3, 1, 0), (50, 10, 140)]
)
def test_jaccard_estimates_are_approximately_unbiased(common, left, right):
    union_size, trials = common + left + right, 2000
    elements = np.random.default_rng(4).integers(
        2**64, size=(trials, union_size), dtype=np.uint64
    )
    a = build_sketches(list(elements[:, : left + common]))
    b = build_sketches(list(elements[:, left:]))
    sizes = np.full(trials, left + common), np.full(trials, right + common)
    estimates = setsketch.estimate_jaccard(a, b, *sizes)
    assert estimates.mean() == pytest.approx(common / union_size, abs=0.012)
    assert estimates.std() <= 1.02 * (a == b).mean(axis=1).std() < 0.03
    band_matches = (a == b).reshape(trials, 51, 5).all(axis=2)
    assert band_matches.mean() == pytest.approx((common / union_size) ** 5, abs=0.005)
