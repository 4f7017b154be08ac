"""Near-duplicate document detection using SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, row_number, struct, xxhash64

from potsync.llm.anchor_covering import find_near_duplicate_edges
from potsync.llm.components import find_component_roots
from potsync.llm.frames import TextBlocks, store, text_bytes, with_text_columns

HASH_SEED = 42
_HASHES_PER_STEP = 1 << 15


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash: the bits set in over half its word shingle hashes, counting repeats.

    A-Z are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(hashes, _HASHES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), "big"
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a ``fingerprint`` column with each text's 64-bit SimHash reinterpreted as a signed long."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_blocks(blocks: TextBlocks):
        for texts in blocks:
            fingerprints = np.array(
                [compute_fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield [fingerprints.view(np.int64)]

    return with_text_columns(docs, "fingerprint long", fingerprint_blocks)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, dropping other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts are matched like any other, and
    duplicate rows share a component. Rows with a null id are matched too, but ``component_id`` is
    null only if every id in the component is null.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    members = _with_groups(fingerprints, max_distance)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    joined = members.join(store(component_ids, "groups"), "group")
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per component of ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by content, so
    the result does not depend on row order.
    """
    row_key = concat_ws(":", "doc_id", xxhash64(text_bytes()))
    keyed_docs = docs.select("doc_id", row_key.alias("identity"), "text")
    members = _with_groups(
        with_fingerprints(keyed_docs, shingle_words).drop("text"), max_distance
    )
    first_key = F.min(struct(col("doc_id").isNull(), "doc_id", "identity"))["identity"]
    canonical_keys = store(
        members.groupBy("group").agg(first_key.alias("identity")), "keepers"
    )
    wrapped_rows = docs.select(row_key.alias("identity"), struct("*").alias("whole"))
    tiebreak_window = Window.partitionBy("identity").orderBy(
        col("whole").cast("string")
    )
    candidates = wrapped_rows.join(canonical_keys, "identity", "left_semi")
    return (
        candidates.withColumn("place", row_number().over(tiebreak_window))
        .filter("place = 1")
        .select("whole.*")
    )


def _with_groups(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, the smallest fingerprint in each row's connected component.

    Fingerprints are deduplicated before matching.
    """
    df = store(df, "fingerprints")
    distinct = store(df.select("fingerprint").distinct(), "distinct-fingerprints")
    roots = find_component_roots(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "group")
    members = df.join(roots, "fingerprint", "left")
    return store(
        members.withColumn("group", coalesce("group", "fingerprint")), "members"
    )
