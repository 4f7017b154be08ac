import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from potsync.llm import queries, shared_regions
from potsync.llm.suffix_array import COVER, PERIOD, SuffixSorter
from potsync.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, generate_text


def brute_force_dedup(rows, window=50):
    """Yield each row's ID, removed spans and remaining bytes by indexing every byte window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for pos in range(len(data) - window + 1):
            min_doc_ids.setdefault(data[pos : pos + window], doc_id)
    for doc_id, data in rows:
        dup_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1 if doc_id is not None else 0):
            if min_doc_ids[data[pos : pos + window]] < doc_id:
                dup_mask[pos : pos + window] = b"\1" * window
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), dup_mask.__getitem__)
            if is_dup
        ]
        kept_bytes = bytes(byte for byte, is_dup in zip(data, dup_mask) if not is_dup)
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_bytes


def assert_matches_brute_force(spark, rows, window=50, **kwargs):
    result = remove_duplicate_substrings(frame(spark, rows), window, **kwargs).collect()
    actual = Counter(
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept_bytes)) for r in result
    )
    assert actual == Counter(brute_force_dedup(rows, window))
    return result


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("\0ab\xff", max_size=35), st.integers(1, 12)), max_size=6
    ),
    st.sampled_from([8, 64, 1024]),
    st.integers(1, 3),
)
def test_concatenated_buckets_equal_suffix_array(repeats, bucket_size, stride):
    data = "".join(text * count for text, count in repeats).encode("latin-1")
    buckets = SuffixSorter(data, bucket_size).buckets(
        np.arange(len(data)) % stride == 0
    )
    expected = sorted(range(0, len(data), stride), key=lambda pos: data[pos:])
    assert [pos for bucket in buckets for pos in bucket] == expected


def test_bucket_size_is_bounded_when_all_suffixes_share_a_prefix():
    buckets = list(SuffixSorter(b"a" * 60_000, 1000).buckets(np.ones(60_000, bool)))
    assert max(map(len, buckets)) < 3000
    assert np.concatenate(buckets).tolist() == list(range(59_999, -1, -1))


def test_handles_edge_case_rows_and_duplicates_near_window_size(spark):
    base = generate_text(1, 300)
    long_text = generate_text(2, 30_000)
    rows = [
        (10, base),
        (10, base),
        (10, base[200:900]),
        (None, base),
        (11, base),
        (11, base),
    ]
    rows += [(20 + n, f"#{base[100 : 100 + n]}#") for n in (49, 50, 51)]
    rows += [
        (-5, generate_text(3, 40) * 3),
        (None, generate_text(4, 40)),
        (12, generate_text(4, 40)),
    ]
    rows += [
        (1, generate_text(5, 40)[:30]),
        (2, generate_text(5, 40)[30:60]),
        (3, generate_text(5, 40)),
    ]
    rows += [
        (2**62, long_text),
        (90, long_text[5000:120_000]),
        (91, "xy" * 20_000),
        (92, "yx" * 30),
    ]
    rows += [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    assert_matches_brute_force(spark, rows)


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    shared = generate_text(6, 20)
    result = assert_matches_brute_force(
        spark, [(1, f"aī{shared}è"), (2, f"bë{shared}éc")]
    )
    assert {row.doc_id: row.kept_text for row in result} == {1: f"aī{shared}è", 2: "bc"}


@pytest.mark.parametrize("window", [16, 50, 77])
def test_matches_brute_force_on_skewed_data(spark, monkeypatch, window):
    monkeypatch.setattr(shared_regions, "_SAMPLE_RATE", 0.3)
    rng = random.Random(window)
    base = generate_text(7, 120)
    line = generate_text(8, 7)
    edited = (
        base[:pos] + rng.choice("XYZ") + base[pos:]
        for pos in rng.choices(range(600), k=150)
    )
    wrapped = (
        f"{generate_text(n % 120, 9)} {line} {generate_text(n % 70, 9)}"
        for n in range(150)
    )
    texts = [*[base] * 150, *edited, *wrapped]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), window, shard_bytes=3000)


def test_rejects_window_too_short_for_anchors(spark):
    with pytest.raises(ValueError, match="at least 16"):
        remove_duplicate_substrings(frame(spark, []), window=15)


def test_suffix_dedup_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = set()
    for doc_id, spans, kept_bytes in brute_force_dedup(sample_texts.items()):
        size = len(sample_texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.add((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert (
        set(map(tuple, queries.suffix_dedup(spark, sample_dir).collect())) == expected
    )
