import pytest
from pyspark.errors import PySparkException

from potsync import schemas
from potsync.operators.catalog import TagCatalog
from potsync.quality.tags import audit_catalog
from potsync.sources.text import read_listing_files
from tests import rows
from tests.rows import OTHER_SERVER, SERVER, frame, tag, values


def make_catalog(spark, paths, **plant_overrides):
    listing_df = frame(
        spark, schemas.TAG_LISTING, [{"list_plant": "AAA", "path": p} for p in paths]
    )
    return TagCatalog(
        listing_df, frame(spark, schemas.PLANTS, [rows.plant(**plant_overrides)])
    )


@pytest.mark.parametrize(
    ("layout", "name", "spelled"),
    [
        ("numbered", "AAA1.EL.CU.2847_VCUVE.PV", (2847, "v", True)),
        ("numbered", "AAA1.EL.RECTIF.0047.IMFC.PV", (47, "i", True)),
        ("numbered", "AAA1.EL.CU.2847_ANODE-20.PV", (2847, "iano20", True)),
        ("numbered", "AAA1.EL.CU.2847_ANODE-21.PV", (2847, "iano21", False)),
        ("numbered", "AAA1.EL.CU.28a7_VCUVE.PV", (None, "v", False)),
        ("numbered", "AAA1.EL.CU.2847_VCUVE.PV ", (2847, "ianoPV", False)),
        ("numbered", "BBB1.EL.CU.2847_VCUVE.PV", (2847, "v", False)),
        ("lettered", "AAA1.EL.C.A047_VCUVE.PV", (1047, "v", True)),
        ("lettered", "AAA1.EL.C.Z047_ANODE-07.PV", (2047, "iano07", True)),
        ("lettered", "AAA1.EL.RECTI.1047.IMFC.PV", (1047, "i", True)),
        ("lettered", "", (None, "iano", False)),
    ],
)
def test_parses_and_validates_tag_names(spark, layout, name, spelled):
    lines_df = make_catalog(spark, [SERVER + name], tag_layout=layout).lines()
    assert values(lines_df, "tag", "pot", "kind", "is_valid") == [(name, *spelled)]


def test_tag_on_two_servers_has_two_paths_without_duplicating_readings(spark):
    catalog = make_catalog(
        spark, [SERVER + tag("v"), SERVER + tag("v"), OTHER_SERVER + tag("v")]
    )
    assert catalog.paths().count() == 2
    assert (
        catalog.label(
            rows.readings(spark, rows.make_reading(tag("v"), "2024-03-01"))
        ).count()
        == 1
    )


def test_reads_one_listing_file_per_plant(spark, tmp_path):
    paths = [
        line["path"] for line in rows.listing(("AAA", pot) for pot in range(1101, 1115))
    ]
    (tmp_path / "a.txt").write_bytes("\r\n".join(paths).encode())
    (tmp_path / "b.txt").write_text(f"\n{SERVER}{tag('v', plant='BBB')}\n")
    listing_df = read_listing_files(
        spark, {"AAA": tmp_path / "a.txt", "BBB": tmp_path / "b.txt"}
    )
    catalog = TagCatalog(
        listing_df, frame(spark, schemas.PLANTS, map(rows.plant, ["AAA", "BBB"]))
    )
    audit_rows = values(audit_catalog(catalog), "plant", "tag_count", "is_complete")
    assert audit_rows == [("AAA", 22, True)] * 14 + [("BBB", 1, False)]
    assert values(catalog.lines().filter("NOT is_valid"), "list_plant", "path") == [
        ("BBB", "")
    ]


def test_catalog_filters_by_plant_and_rejects_unknown_plants(catalog):
    assert values(catalog.only(["BBB"]).pots(), "plant", "pot") == [("BBB", 1101)]
    with pytest.raises(ValueError, match="no tag rules for plant ZZZ"):
        catalog.only(["AAA", "ZZZ"])


def test_unknown_layout_raises_instead_of_dropping_plant(spark):
    catalog = make_catalog(spark, [SERVER + tag("v")], tag_layout="dotted")
    with pytest.raises(PySparkException, match="no tag rules for layout dotted"):
        catalog.tags()
