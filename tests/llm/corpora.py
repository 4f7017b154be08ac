"""Small test corpora and related helpers. All texts are synthetic."""

import random
import zlib

import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c ",
    "one",
    "ends in spaces  ",
    "It's   we'll they'RE 'sam ''s  'd\n\nNext\n \nline \n",
    "no break    wide 　 \x85 \x1c\x1d \x00 nul",
    "Größe ΟΔΟΣ İstanbul é é ǅ ﬁ ª µ ß 中文 かな 😀😀 👩‍💻",
    "12345 1,024.5 ٣٤ ½ x2 a_b a--b (a) [b]... ?!",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>\n\n <|endoftext|>\n<|ENDOFTEXT|> <|endoftext",
    "a" * 3001 + " " + "!" * 1000 + " " * 500 + "ab" * 700,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate reproducible sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllable_text = (
        "an ble ea ed en er es ha he in ing ly nd nt on or ou re sh st th ti tion wh"
    )
    syllables = syllable_text.split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def frame(spark, rows, partitions: int = 3):
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        partitions
    )


def make_docs(spark, texts, partitions: int = 3):
    return frame(spark, enumerate(texts), partitions)


def collect_column_by_id(df, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def read_parquet_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def compute_held_out_recalls(predictions, data_dir, label_col: str) -> list[float]:
    """Return the recall for labels 0 and 1 on the held-out documents."""
    labels = {
        row["doc_id"]: row[label_col] for row in read_parquet_rows(data_dir, "labels")
    }
    assert all(row.held_out == is_held_out(row.doc_id) for row in predictions)
    assert all(0 <= row.score <= 1 for row in predictions)
    pairs = [
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    ]
    return [
        pairs.count((label, label)) / sum(y == label for y, _ in pairs)
        for label in (0, 1)
    ]
