"""Corpus operators as pipeline stages. Each takes a SparkSession, documents and a data directory.

The filters are trained on the directory's labelled documents and applied to the input documents.
All stages except packing preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length, size, struct, when

from potsync.llm import packing, simhash
from potsync.llm.lexicon_learning import learn_lexicon
from potsync.llm.quality_rules import fit_quality_trees, classify_quality
from potsync.llm.suffix_dedup import remove_duplicate_substrings
from potsync.llm.tables import read_labelled, resolve_vocabulary_path
from potsync.llm.tokenizing import with_token_buffers
from potsync.llm.toxicity import score_toxicity

TOXICITY_THRESHOLD = 0.5
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
MAX_PADDING = 4
_BYTES_PER_TOKEN = 3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Null and empty texts are kept."""
    scored = score_toxicity(
        _wrap_rows(docs), learn_lexicon(*read_labelled(spark, sf_dir))
    )
    return scored.filter(col("toxicity") < TOXICITY_THRESHOLD).select("whole.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or decision trees, including null and empty texts."""
    classified = classify_quality(
        _wrap_rows(docs), fit_quality_trees(*read_labelled(spark, sf_dir))
    )
    return classified.filter("kept").select("whole.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group; identical rows are kept once."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, and update ``n_chars`` if present.

    Every row is kept, even if its text becomes empty. Rows with no duplicate passages or a null
    text are unchanged.
    """
    deduplicated = remove_duplicate_substrings(_wrap_rows(docs))
    original_row = col("whole")
    updated_row = original_row.withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    output_row = when(size("removed") > 0, updated_row).otherwise(original_row)
    return deduplicated.select(output_row.alias("whole")).select("whole.*")


def pack_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize, append the end-of-document token (id 2), and pack into 4096-token sequences.

    Returns the pieces from ``packing.pack_examples``, each with an ``ids_crc32`` checksum. Every
    token contributes to the loss, and a null or empty text yields only the end-of-document token.
    """
    tokenizer_file = resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    estimated_tokens = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_TOKEN
    examples = with_token_buffers(
        docs.select("doc_id", "text"), tokenizer_file, END_OF_DOCUMENT
    )
    pieces = packing.pack_examples(
        examples, max_padding=MAX_PADDING, expected_tokens=estimated_tokens
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select id, text and a ``whole`` struct that protects the input columns from being overwritten."""
    return docs.select("doc_id", "text", struct("*").alias("whole"))
