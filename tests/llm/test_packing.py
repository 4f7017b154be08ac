import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from potsync.llm import queries
from potsync.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    assign_to_sequences,
)

SCHEMA = "doc_id long, token_ids array<int>, mask array<boolean>"


def group_pieces(pieces, key, pos_col):
    """Group pieces by document or sequence in order, asserting they are contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[pos_col]):
        assert piece.length > 0 and piece[pos_col] == sum(
            p.length for p in groups[piece[key]]
        )
        groups[piece[key]].append(piece)
    return groups


def unpack_token_ids(row):
    return memoryview(row.token_ids).cast("I").tolist()


def make_instruction_examples(count):
    """Yield synthetic prompt/response examples with loss on the response tokens only."""
    rng = random.Random(0)
    for doc_id in range(count):
        prompt_len, response_len = (int(rng.expovariate(1 / 14)) + 1 for _ in range(2))
        ids = rng.choices(range(70_000), k=prompt_len + response_len)
        yield doc_id, ids, [False] * prompt_len + [True] * response_len


def test_assigns_examples_that_best_match_remaining_sequence_capacity():
    lengths, loss_counts = [5, 5, 4, 4], [5, 0, 4, 1]
    mask = np.concatenate(
        [np.arange(size) < count for size, count in zip(lengths, loss_counts)]
    )
    offsets = np.cumsum([0, *lengths])
    loss_prefix_sums = np.cumsum([0, *mask])
    assignments = assign_to_sequences(
        offsets,
        loss_prefix_sums,
        SequenceLimits(tokens=10, segments=3, loss_tokens=5),
        None,
    )
    assert list(assignments) == [
        (0, 5, 0, 0),
        (5, 10, 0, 5),
        (10, 14, 1, 0),
        (14, 18, 1, 4),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"pool_tokens": 5000},
        {"max_padding": 0},
        {"pool_tokens": 900, "expected_tokens": 0},
    ],
)
def test_respects_limits_and_packs_each_token_exactly_once(spark, options):
    rows = list(make_instruction_examples(600))
    limits = SequenceLimits(tokens=96, segments=5, loss_tokens=52)
    pieces = pack_examples(
        spark.createDataFrame(rows, SCHEMA), limits, "mask", **options
    ).collect()
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, ids, mask in rows:
        group = by_document[doc_id]
        assert [token for piece in group for token in unpack_token_ids(piece)] == ids
        assert [flag for piece in group for flag in piece.loss_mask] == mask
        if "max_padding" not in options and len(ids) <= 96 and sum(mask) <= 52:
            assert len(group) == 1
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for group in sequences.values():
        assert len(group) <= 5 and sum(piece.length for piece in group) <= 96
        assert (
            sum(sum(p.loss_mask) for p in group)
            == sum(p.loss_tokens for p in group)
            <= 52
        )
    assert len(sequences) <= 1.15 * sum(piece.length for piece in pieces) / 96


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(n, [n] * 3, None) for n in range(200)]
    first, second = (
        sorted(
            pack_examples(
                spark.createDataFrame(input_rows, SCHEMA).repartition(partitions),
                SequenceLimits(10),
            ).collect()
        )
        for input_rows, partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert first == second


def test_packing_handles_edge_case_rows(spark):
    rows = [
        (1, [5, 6], [True]),
        (1, [5, 6], [True]),
        (None, [7, None], [None, True, True]),
    ]
    rows += [(2, None, None), (3, [], []), (4, [8], None)]
    examples = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 size", "2 pool", "3 offset"
    )
    pieces = pack_examples(examples, loss_mask="mask").collect()
    actual = Counter((p.doc_id, *unpack_token_ids(p), *p.loss_mask) for p in pieces)
    assert actual == {
        (1, 5, 6, True, False): 2,
        (None, 7, 0, False, True): 1,
        (4, 8, False): 1,
    }
    assert not pack_examples(examples.limit(0)).collect()


def test_assembled_sequences_are_padded(spark):
    rows = [(1, [1, 2, 3], [False, True, True]), (2, [70_000], [True])]
    pieces = pack_examples(
        spark.createDataFrame(rows, SCHEMA), SequenceLimits(6), "mask"
    )
    (sequence,) = assemble_sequences(pieces, 6, pad_id=9).collect()
    assert unpack_token_ids(sequence) == [
        1,
        2,
        3,
        70_000,
        9,
        9,
    ] and sequence.segment_lengths == [3, 1]
    assert sequence.loss_mask == [False, True, True, True, False, False]


def test_packed_sequences_query_matches_reference_tokenizer_with_minimal_padding(
    spark, word_bpe_json, sample_dir, sample_texts
):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    tokenizer = Tokenizer.from_file(word_bpe_json)
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in sample_texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            buffer = struct.pack(
                f"<{piece.length}I", *ids[piece.start : piece.start + piece.length]
            )
            assert (piece.ids_crc32, piece.doc_tokens) == (zlib.crc32(buffer), len(ids))
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    lengths = [sum(piece.length for piece in sequence) for sequence in sequences]
    assert max(lengths) <= 4096 and np.mean(lengths) >= 0.99 * 4096
