"""The insults and their obfuscated spellings in this module are synthetic test data."""

import math
import re
from collections import Counter

import pytest

from potsync.llm import queries
from potsync.llm.folding import normalize_words
from potsync.llm.lexicon_learning import learn_lexicon
from potsync.llm.toxicity import (
    CLEAN_LOG_ODDS,
    DEFAULT_LEXICON,
    Lexicon,
    LexiconMatcher,
    score_toxicity,
)
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_docs,
    generate_text,
)


@pytest.mark.parametrize(
    "disguise",
    ["LOSER!!", "l0s3r", "1o$er", "lоѕеr", "ｌｏｓｅｒ", "lo​ser$$$", "𝐥𝐨𝐬𝐞𝐫"],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert normalize_words(disguise) == normalize_words("loser")


def test_normalization_preserves_numbers_and_accented_letters():
    assert normalize_words("455, $5 été") == ["455", "$5", "été"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("trash trash, TRASH", {0: 3}),
        ("trashy mistrash", {}),
        ("idiots, an idiot", {1: 2}),
        ("shut\n\n up", {2: 1}),
        ("the trash can is trash", {0: 1}),
        ("trash cans; take out the trash", {}),
        ("trash " + "word " * 399, {0: 0.5}),
    ],
)
def test_matcher_respects_word_boundaries_exceptions_and_text_length(text, expected):
    matcher = LexiconMatcher(
        ["trash", "idiot*", "shut up"], ["trash can*", "out the trash"]
    )
    assert matcher.exposure(text.encode()) == expected


def test_scores_match_hand_computed_values(spark):
    texts = [
        "you m0r0n, you fool",
        "fool " + generate_text(1, 39_999),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_toxicity(
        make_docs(spark, texts), Lexicon({"moron": 3, "fool": 2, "": 9})
    )
    log_odds_deltas = [5, 0.1, *[0] * len(EDGE_CASE_TEXTS)]
    expected = [
        1 / (1 + math.exp(-CLEAN_LOG_ODDS - delta)) for delta in log_odds_deltas
    ]
    assert collect_column_by_id(scored_df, "toxicity") == pytest.approx(expected)
    assert collect_column_by_id(scored_df, "toxic_terms")[:3] == [
        ["fool", "moron"],
        ["fool"],
        [],
    ]


def test_empty_lexicon_matches_nothing():
    assert LexiconMatcher([], []).exposure(b"idiot") == {}


def test_falls_back_to_default_lexicon_without_labels(spark):
    docs_df = make_docs(
        spark, ["you 1d10t", "a pathetic loser", "an ugly duckling by the trash can"]
    )
    learned_lexicon = learn_lexicon(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    scores = collect_column_by_id(score_toxicity(docs_df, learned_lexicon), "toxicity")
    assert scores == collect_column_by_id(
        score_toxicity(docs_df, DEFAULT_LEXICON), "toxicity"
    )
    assert [score >= 0.5 for score in scores] == [True, True, False]


def test_learns_terms_from_training_fold_only(spark):
    def get_insult(doc_id):
        return " qqzork qqzork" if corpora.is_held_out(doc_id) else " vvmpf vvmpf"

    docs_df = make_docs(
        spark, [generate_text(n, 60) + get_insult(n) * (n % 8 == 0) for n in range(400)]
    )
    labels = [(n, int(n % 8 == 0)) for n in range(400)]
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    eval_df = make_docs(
        spark, ["vvmpf vvmpf", "qqzork qqzork", generate_text(999, 300)]
    )
    scores = collect_column_by_id(score_toxicity(eval_df, lexicon), "toxicity")
    assert [score >= 0.5 for score in scores] == [True, False, False]


def find_garbled_toxic_ids_without_toxic_words(data_dir) -> set[int]:
    """Return the IDs of garbled documents labelled toxic that contain no typically toxic word."""
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in corpora.read_parquet_rows(data_dir, "documents")
    }
    labels = corpora.read_parquet_rows(data_dir, "labels")
    words_by_id = {
        doc_id: set(re.findall(r"\w+", text.lower()))
        for doc_id, text in texts_by_id.items()
    }
    doc_freq = Counter(
        (word, row["toxic"]) for row in labels for word in words_by_id[row["doc_id"]]
    )
    toxic_words = {
        word
        for word, _ in doc_freq
        if doc_freq[word, 1] >= 5 and doc_freq[word, 1] > 2 * doc_freq[word, 0]
    }
    garbled_ids = (
        row["doc_id"] for row in labels if row["toxic"] and not row["quality"]
    )
    return {doc_id for doc_id in garbled_ids if not words_by_id[doc_id] & toxic_words}


def test_held_out_recall_with_hundreds_of_labels(spark, sample_dir):
    predictions = queries.toxicity_scores(spark, sample_dir).collect()
    clean_recall, toxic_recall = corpora.compute_held_out_recalls(
        predictions, sample_dir, "toxic"
    )
    assert clean_recall >= 0.98 and toxic_recall >= 0.75


def test_full_held_out_recall_on_detectable_toxicity_with_thousands_of_labels(
    spark, samples
):
    data_dir = samples / "sf0.1"
    undetectable_ids = find_garbled_toxic_ids_without_toxic_words(data_dir)
    scored_rows = queries.toxicity_scores(spark, str(data_dir)).collect()
    predictions = [row for row in scored_rows if row.doc_id not in undetectable_ids]
    clean_recall, toxic_recall = corpora.compute_held_out_recalls(
        predictions, data_dir, "toxic"
    )
    assert clean_recall >= 0.99 and toxic_recall == 1
