"""The tag catalog, which maps each historian tag to a pot and column."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    isnotnull,
    row_number,
    size,
)

from potsync.functions import tags
from potsync.functions.values import kind_names
from potsync.operators.sizing import MeasuredFrame, checkpoint_with_metrics
from potsync.schemas import ANODE_KINDS, POT_KEYS


def expected_kinds() -> Column:
    """Return a pot's expected kinds in lexicographic order, based on the ``anodes`` column."""
    anode_kinds = F.slice(kind_names(ANODE_KINDS), 1, col("anodes"))
    return concat(kind_names(["i"]), anode_kinds, kind_names(["v"]))


class TagCatalog:
    """Parses and validates listing lines ``(list_plant, path)`` using the rules in ``plants``.

    A line is valid if it parses to the plant of its source file, a pot, and one of that plant's
    kinds. Valid tags are computed once, so every step of a job sees the same set.
    """

    def __init__(self, listing: DataFrame, plants: DataFrame):
        self._listing = listing
        self.plants = plants

    def only(self, plant_codes: Collection[str]) -> TagCatalog:
        """Filter the catalog to the given plants. Raises ``ValueError`` if any lacks tag rules."""
        plants = self.plants.filter(col("plant").isin(list(plant_codes)))
        supported = plants.filter(col("tag_layout").isin(list(tags.LAYOUTS))).select(
            "plant"
        )
        unknown = set(plant_codes) - {row.plant for row in supported.collect()}
        if unknown:
            raise ValueError(f"no tag rules for plant {', '.join(sorted(unknown))}")
        return TagCatalog(self._listing, plants)

    def lines(self) -> DataFrame:
        """Return the distinct lines of known plants, with parsed fields and an ``is_valid`` flag."""
        return self._parsed.distinct()

    def paths(self) -> DataFrame:
        """Return the distinct valid paths. A tag listed under two servers has two paths."""
        return (
            self._parsed.filter("is_valid")
            .select(*POT_KEYS, "tag", "path", "kind")
            .distinct()
        )

    def tags(self) -> DataFrame:
        """Return the distinct valid tags with their plant, pot and kind."""
        return self._labels.frame.select(*POT_KEYS, "tag", "kind")

    def pots(self) -> DataFrame:
        """Return the pots that have at least one valid tag."""
        return self._labels.frame.select(*POT_KEYS).distinct()

    @property
    def pot_count(self) -> int:
        return self._labels.figures["pot_count"]

    def label(self, readings: DataFrame) -> DataFrame:
        """Join readings to the catalog, dropping those without a valid tag.

        Adds ``plant``, ``pot`` and ``kind``; ``slot``, the kind's index among the value
        columns; and ``tag_rank``, which ranks tags that map to the same column by name.
        """
        return readings.join(self._labels.join_side, "tag")

    @cached_property
    def _labels(self) -> MeasuredFrame:
        rank_window = Window.partitionBy(*POT_KEYS, "kind").orderBy("tag")
        valid_tags = self._parsed.filter("is_valid").select(*POT_KEYS, "tag", "kind")
        return checkpoint_with_metrics(
            valid_tags.repartition(*POT_KEYS, "kind")
            .distinct()
            .select(
                "*",
                (array_position(kind_names(), col("kind")) - 1)
                .cast("int")
                .alias("slot"),
                row_number().over(rank_window).alias("tag_rank"),
            ),
            pot_count=size(collect_set(concat_ws("/", *POT_KEYS))),
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        rules = self.plants.select(
            col("plant").alias("list_plant"), "tag_layout", "anodes"
        )
        tag = tags.extract_tag(col("path"))
        layout = col("tag_layout")
        parsed_cols = {
            "tag": tag,
            "plant": tags.extract_plant(tag),
            "pot": tags.extract_pot(tag, layout),
            "kind": tags.extract_kind(tag, layout),
        }
        is_valid = (
            (col("plant") == col("list_plant"))
            & isnotnull("pot")
            & array_contains(expected_kinds(), col("kind"))
        )
        return (
            self._listing.join(rules, "list_plant")
            .withColumns(parsed_cols)
            .select("list_plant", "path", *parsed_cols, is_valid.alias("is_valid"))
        )
