"""Coverage, name variants, filled figures, combinations, files and SQL over crop records."""

from __future__ import annotations

from itertools import combinations

import pytest

from furrow.plans import crop_completeness as p
from furrow.plans import crop_files, crops
from tests.compare import assert_same, normalise
from tests.conftest import data_root

CASES = [
    (p.crop_district_coverage_job, p.CROP_DISTRICT_COVERAGE_SQL),
    (p.crop_name_variants_job, p.CROP_NAME_VARIANTS_SQL),
    (p.crop_production_fill_job, p.CROP_PRODUCTION_FILL_SQL),
    (crop_files.crop_totals_sql_view_job, crop_files.CROP_TOTALS_SQL_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, job, sql):
    root = f"{data_root()}/{scale}"
    assert_same(job(spark, root), root, sql, nonempty=False)


def test_names_one_character_apart(spark):
    """Made-up names: a letter left out, replaced, added, in another case, and two letters apart."""
    names = ["Wheat", "Wheat", "Whea", "wheet", "Wheats", "WHEAT", "Wheatss", "Rice", ""]
    rows = [("S", "D", 2000, "Kharif", name, 1.0, 1.0) for name in names]
    got = p.name_variants(spark.createDataFrame(rows, crops.raw_crops(spark, f"{data_root()}/odd").schema)).collect()
    pairs = {frozenset((r.name, r.variant)) for r in got}
    close = ["Wheat", "Whea", "wheet", "Wheats", "WHEAT"]
    expected = {frozenset(("Wheat", other)) for other in close[1:]} | {frozenset(("WHEAT", x)) for x in ("Whea", "wheet", "Wheats")}
    assert pairs == expected | {frozenset(("Wheats", "Wheatss"))} and len(got) == len(pairs)
    assert all(r.name == "Wheat" and r.n_rows == 2 for r in got if "Wheat" in (r.name, r.variant))


def test_combinations_equal_counting_every_set(spark):
    """Made-up baskets, one of them at the very limit."""
    baskets = [{"a", "b", "c"}] * 7 + [{"a", "b"}] * 5 + [{"c", "d"}] * 2 + [{"a"}] * 25 + [{"b", "d"}]
    rows = [("S", f"D{i}", 2000, "Rabi", crop, 1.0, 2.0) for i, basket in enumerate(baskets) for crop in basket]
    rows += rows[:3] + [("S", "D0", 2000, "Rabi", "z", 1.0, 0.0), ("S", "D0", 2000, "Rabi", "z", 1.0, None)]
    table = spark.createDataFrame(rows, crops.raw_crops(spark, f"{data_root()}/odd").schema)
    held = lambda items: sum(set(items) <= basket for basket in baskets)
    expected = []
    for size in (2, 3, 4):
        for items in combinations("abcd", size):
            if held(items) * 20 >= len(baskets):
                support, chance = held(items) / len(baskets), 1.0
                for item in items:
                    chance *= held(item) / len(baskets)
                expected.append((" | ".join(items), size, held(items), support, support / chance))
    got = [tuple(r) for r in p.crop_combinations(spark, table).collect()]
    assert sorted(normalise(got)) == sorted(normalise(expected)) and len(got) == 5


def test_records_from_files_equal_the_cleaned_table(spark, tmp_path):
    """Made-up names with commas and quotes survive the files."""
    raw = crops.raw_crops(spark, f"{data_root()}/odd")
    odd = [(' "A", b\\', "D ", 2001, "Rabi  ", 'x""', 0.1, None), ("A", "D", 2002, "Rabi", "y\\", None, 1e-300)]
    raw = raw.unionByName(spark.createDataFrame(odd, raw.schema))
    path = str(tmp_path / "files")
    raw.repartition(3).write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    loaded = crop_files.load_crop_files(spark, path).collect()
    assert sorted(normalise(loaded)) == sorted(normalise(crops.clean_crops(raw).collect()))
