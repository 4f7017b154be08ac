"""Parse the plant, pot and measurement kind from historian tags."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, raise_error, regexp_extract, substr, when

# A path is a server prefix of this length followed by the tag, which starts with the plant code.
SERVER_PREFIX_LENGTH = 13
PLANT_CODE_LENGTH = 3

# Tag suffixes for pot voltage and line current; every other tag is an anode current.
VOLTAGE_SUFFIX = "VCUVE.PV"
LINE_CURRENT_SUFFIX = "IMFC.PV"


@dataclass(frozen=True)
class TagLayout:
    """The 1-based start positions of the pot and anode numbers in a tag.

    If ``potroom_at`` is set, the letter there encodes the pot's first digit: 1 for A, otherwise 2.
    Line current tags always contain all four digits.
    """

    pot_at: int
    line_current_pot_at: int
    anode_at: int
    potroom_at: int | None = None

    def pot_text(self, tag: Column) -> Column:
        if self.potroom_at is None:
            text = tag.substr(self.pot_at, 4)
        else:
            potroom = when(tag.substr(self.potroom_at, 1) == "A", "1").otherwise("2")
            text = concat(potroom, tag.substr(self.pot_at, 3))
        is_line_current = tag.endswith(LINE_CURRENT_SUFFIX)
        return when(is_line_current, tag.substr(self.line_current_pot_at, 4)).otherwise(
            text
        )

    def anode_text(self, tag: Column) -> Column:
        return tag.substr(self.anode_at, 2)


# Supported layouts, keyed by a plant's ``tag_layout`` value.
LAYOUTS = {
    "numbered": TagLayout(pot_at=12, line_current_pot_at=16, anode_at=23),
    "lettered": TagLayout(
        pot_at=12, line_current_pot_at=15, anode_at=22, potroom_at=11
    ),
}


def extract_tag(path: Column) -> Column:
    return substr(path, lit(SERVER_PREFIX_LENGTH + 1))


def extract_plant(tag: Column) -> Column:
    return tag.substr(1, PLANT_CODE_LENGTH)


def extract_kind(tag: Column, layout: Column) -> Column:
    """Return the value column name for a tag. The column is not guaranteed to exist."""
    anode = _extract_by_layout(layout, lambda tag_layout: tag_layout.anode_text(tag))
    return (
        when(tag.endswith(VOLTAGE_SUFFIX), "v")
        .when(tag.endswith(LINE_CURRENT_SUFFIX), "i")
        .otherwise(concat(lit("iano"), anode))
    )


def extract_pot(tag: Column, layout: Column) -> Column:
    """Return the pot number, or null if it is not four ASCII digits."""
    text = _extract_by_layout(layout, lambda tag_layout: tag_layout.pot_text(tag))
    return regexp_extract(text, "[0-9]{4}", 0).try_cast("int")


def _extract_by_layout(
    layout: Column, extractor: Callable[[TagLayout], Column]
) -> Column:
    result = raise_error(concat(lit("no tag rules for layout "), layout))
    for name, tag_layout in LAYOUTS.items():
        result = when(layout == name, extractor(tag_layout)).otherwise(result)
    return result
