"""Format conversations for training and parse them back using only native Spark expressions.

Each conversation is serialized as a string of blocks. Consecutive turns with the same role share
a block::

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Markers inside a role or text are escaped by inserting a backslash after the ``<``, even if
backslashes are already present there. Unescaping removes one. All other text is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from potsync.llm.frames import evaluate_once

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"

_BEFORE_MARKER_NAME = r"(?=\\*+(?:/?turn|text)>)"
# F.aggregate copies its accumulator at every step, so long conversations are formatted in pages.
_TURNS_PER_PAGE = 64
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def escape(text: Column) -> Column:
    return regexp_replace(text, "<" + _BEFORE_MARKER_NAME, r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _BEFORE_MARKER_NAME, "<")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate (``conv_id``, ``turn``, ``role``, ``text``) rows into one row per conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: the (``start``, ``length``) in UTF-8
    bytes of each text whose role is in ``loss_roles``, excluding markers. Other columns are dropped.

    Null roles and texts are treated as empty strings. Rows are ordered by turn (nulls last), role
    and text, and duplicates are preserved. Rows with a null ``conv_id`` form one conversation.
    Empty input produces empty output.

    Each conversation is one training example and must fit in a single row. For larger ones, set
    ``turns_per_part`` to emit one row per range of that many turn numbers, indexed by ``part``.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn_struct = struct(
        col("turn").isNull(), "turn", role.alias("role"), text.alias("text")
    )
    part_cols = (
        [floor(col("turn") / turns_per_part).alias("part")] if turns_per_part else []
    )
    sorted_turns = sort_array(collect_list(turn_struct)).alias("turns")
    grouped_df = turns.groupBy("conv_id", *part_cols).agg(sorted_turns)
    keys = grouped_df.columns[:-1]
    page_starts = sequence(lit(0), size("turns") - 1, lit(_TURNS_PER_PAGE))
    pages = transform(
        page_starts, lambda start: _format_page(col("turns"), start, loss_roles)
    )
    byte_offsets = aggregate(
        F.slice("pages.text", 1, size("pages") - 1),
        array(lit(0)),
        lambda acc, page: array_append(acc, element_at(acc, -1) + octet_length(page)),
    )
    spans = zip_with(
        "pages.spans",
        byte_offsets,
        lambda page_spans, offset: transform(
            page_spans, lambda s: s.withField("start", s["start"] + offset)
        ),
    )
    return grouped_df.select(*keys, pages.alias("pages")).select(
        *keys,
        concat(array_join("pages.text", ""), lit(CLOSE)).alias("formatted"),
        flatten(spans).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into (``role``, ``text``) structs, splitting merged turns."""

    def parse_block(fields: Column) -> Column:
        return transform(
            F.slice(fields, 2, size(fields)),
            lambda text: struct(
                unescape(substr(fields[0], lit(len(OPEN) + 1))).alias("role"),
                unescape(text).alias("text"),
            ),
        )

    blocks = transform(split(formatted, CLOSE), lambda block: split(block, TEXT))
    return flatten(transform(blocks, parse_block))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a formatted conversation, in order."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda s: unescape(
                substring(data, s["start"] + 1, s["length"]).cast("string")
            ),
        )

    return evaluate_once(formatted.cast("binary"), extract_spans)


def compute_round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of turns and loss texts parsed from the formatted strings."""
    parsed_df = conversations.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "").alias(
            "loss"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _format_page(turns: Column, start: Column, loss_roles: Sequence[str]) -> Column:
    """Build the ``text`` and ``spans`` of a page, continuing the previous page's open block."""

    def add_turn(page: Column, turn: Column) -> Column:
        closing = when(page["role"].isNotNull(), CLOSE).otherwise("")
        opening = concat(closing, lit(OPEN), escape(turn["role"]))
        is_same_role = page["role"] == turn["role"]
        prefix = concat(
            page["text"], when(is_same_role, "").otherwise(opening), lit(TEXT)
        )
        text = escape(turn["text"])
        span = struct(
            octet_length(prefix).alias("start"), octet_length(text).alias("length")
        )
        spans = when(turn["role"].isin(*loss_roles), array_append(page["spans"], span))
        return _page_struct(
            turn["role"], concat(prefix, text), spans.otherwise(page["spans"])
        )

    empty_page = _page_struct(
        get(turns, start - 1)["role"], lit(""), array().cast(_SPANS_TYPE)
    )
    return aggregate(F.slice(turns, start + 1, _TURNS_PER_PAGE), empty_page, add_turn)


def _page_struct(role: Column, text: Column, spans: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"), spans.alias("spans"))
