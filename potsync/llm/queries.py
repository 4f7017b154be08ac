"""Runs each corpus operator on a full table in a data directory, returning hashes instead of text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from potsync.llm import byte_bpe, neighbours, stages
from potsync.llm.labelled import held_out
from potsync.llm.lexicon_learning import learn_lexicon
from potsync.llm.quality_classifier import fit_knn_model, score_quality
from potsync.llm.quality_rules import fit_quality_trees, classify_quality
from potsync.llm.simhash import find_near_duplicate_groups
from potsync.llm.suffix_dedup import remove_duplicate_substrings
from potsync.llm.tables import (
    read_corpus_table,
    read_documents,
    read_labelled,
    resolve_vocabulary_path,
)
from potsync.llm.token_counts import count_tokens
from potsync.llm.toxicity import score_toxicity

QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 1024
QUERY_STRIDE = 20


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes; return removal counts and a hash of the remaining text."""
    num_bytes = zeroifnull(octet_length("text")).cast("long")
    return remove_duplicate_substrings(read_documents(spark, sf_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and tree model."""
    forest = fit_quality_trees(*read_labelled(spark, sf_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    classified = classify_quality(read_documents(spark, sf_dir), forest)
    return classified.select(
        "doc_id", *count_columns, "base_failed", "kept", "tree_score"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(vectors), query_vectors)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model fitted on the labelled documents."""
    scored = score_quality(
        read_documents(spark, sf_dir), fit_knn_model(*read_labelled(spark, sf_dir))
    )
    return scored.select(_prediction_columns("quality_score", QUALITY_THRESHOLD))


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1024 tokens."""
    tokenizer_path = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts = count_tokens(read_documents(spark, sf_dir), tokenizer_path)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the labels."""
    lexicon = learn_lexicon(*read_labelled(spark, sf_dir))
    scored = score_toxicity(read_documents(spark, sf_dir), lexicon)
    return scored.select(_prediction_columns("toxicity", stages.TOXICITY_THRESHOLD))


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return hashes of each document's byte-level BPE token ids and of the decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(
        resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded = byte_bpe.encode(read_documents(spark, sf_dir), vocabulary)
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each piece."""
    docs = read_documents(spark, sf_dir)
    return stages.pack_documents(spark, docs, sf_dir, tokenizer_dir).drop("token_ids")


def _prediction_columns(score_column: str, threshold: float) -> list[Column]:
    predicted = (col(score_column) >= threshold).cast("int").alias("predicted")
    return [
        col("doc_id"),
        held_out().alias("held_out"),
        col(score_column).alias("score"),
        predicted,
    ]
