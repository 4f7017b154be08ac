import random
import re
from collections import Counter

import pytest
import xxhash

from potsync.llm import anchor_covering, queries
from potsync.llm.anchor_covering import (
    select_cheapest_codes,
    find_near_duplicate_edges,
    build_slice_codes,
)
from potsync.llm.components import find_component_roots
from potsync.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, generate_text


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in columns), 2
    )


def reference_connected_components(values, max_distance):
    """Map each value to its connected component's minimum, using all-pairs Hamming distance."""
    roots = {}
    for seed in sorted(values):
        queue = [seed] if seed not in roots else []
        roots.setdefault(seed, seed)
        for value in queue:
            for other in values:
                if (
                    other not in roots
                    and ((value ^ other) % 2**64).bit_count() <= max_distance
                ):
                    roots[other] = seed
                    queue.append(other)
    return roots


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "A b C d e", generate_text(1, 70_000)], ids=range(14)
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint((text or "").encode(), 4) == reference_fingerprint(text)


@pytest.mark.parametrize("threshold", [1, 2])
@pytest.mark.parametrize("max_distance", range(16))
def test_slice_codes_cover_all_syndromes_and_max_distance(max_distance, threshold):
    codes = build_slice_codes(max_distance, threshold)
    assert codes[-1].shift + codes[-1].width <= 64
    assert sum(code.threshold + 1 for code in codes) == max_distance + 1
    assert all(a.shift + a.width <= b.shift for a, b in zip(codes, codes[1:]))
    for code in codes:
        reachable = filter(None, code.flips_by_syndrome())
        coset_leaders = [
            flips[0] for flips in reachable if flips[0].bit_count() <= code.radius
        ]
        assert len(coset_leaders) == 2 ** len(code.parity_checks)


def test_code_selection_trades_replication_for_fewer_comparisons_at_scale():
    assert sum(code.copies for code in select_cheapest_codes(4, 10**6)) < 40
    assert sum(code.share_compared for code in select_cheapest_codes(4, 10**10)) < 1e-6


@pytest.mark.parametrize(
    ("max_distance", "tile_size", "threshold"),
    [(4, 4096, 1), (4, 7, 1), (1, 4096, 1), (9, 30, 1), (4, 4096, 2), (4, 7, 2)],
)
def test_components_match_brute_force(
    spark, monkeypatch, max_distance, tile_size, threshold
):
    monkeypatch.setattr(anchor_covering, "_SLICE_THRESHOLDS", [threshold])
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(700):
        flips = rng.sample(range(64), max_distance + rng.choice([0, 0, 1]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flips))
    signed = {value - (value >> 63 << 64) for value in values}
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    edges = find_near_duplicate_edges(df, max_distance, tile_size)
    roots = dict(find_component_roots(edges).collect())
    assert {v: roots.get(v, v) for v in signed} == reference_connected_components(
        signed, max_distance
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    pairs = [*zip(range(200), range(1, 200)), *zip(shuffled, shuffled[1:])]
    pairs += [(leaf, 2999) for leaf in range(2000, 2200)] * 2
    edges = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs], "node long, parent long"
    )
    nodes = {node for pair in pairs for node in pair if node % 1000}
    assert sorted(find_component_roots(edges).collect()) == [
        (n, n - n % 1000) for n in sorted(nodes)
    ]


EDGE_CASE_ROWS = [
    (7, generate_text(1, 2000)),
    (7, generate_text(1, 2000)),
    (9, generate_text(1, 2000).upper() + " more"),
    (None, generate_text(1, 2000)),
    (None, generate_text(2, 50)),
    (7, generate_text(3, 50)),
    (5, None),
    (4, " "),
]


def test_grouping_handles_edge_case_rows(spark):
    groups = find_near_duplicate_groups(frame(spark, EDGE_CASE_ROWS)).select(
        "doc_id", "component_id"
    )
    expected = [(7, 7), (7, 7), (9, 7), (None, 7), (None, None), (7, 7), (5, 4), (4, 4)]
    assert Counter(map(tuple, groups.collect())) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(frame(spark, EDGE_CASE_ROWS)).collect()
    assert Counter(map(tuple, deduplicated)) == Counter(
        EDGE_CASE_ROWS[i] for i in (0, 4, 5, 7)
    )


def test_simhash_groups_query_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    roots = reference_connected_components(set(fingerprints.values()), 4)
    component_ids = {}
    expected = [
        (doc_id, f"{value:016x}", component_ids.setdefault(roots[value], doc_id))
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == expected
