import os
import random
from fractions import Fraction
from math import ceil

import pytest

from areascope import jobs
from areascope.functions.text import strip_space
from areascope.operators import near_text, simplify
from areascope.plans import areas
from areascope.plans.organisations import _normalise_spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_pairs_are_all_that_few_edits_join(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("abé漢", k=rng.randint(0, 6))) for _ in range(120)] + ["North Trust", "North  Trusts", "Nort Trsut"]
    left, right = sorted(set(names[::2])), sorted(set(names[1::2]))
    frames = [spark.createDataFrame([(n,) for n in side], f"{c} string") for side, c in ((left, "left"), (right, "right"))]
    for most in (0, 1, 2):
        found = sorted(map(tuple, near_text.near_pairs(*frames, most).collect()))
        assert found == sorted((a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= most)


def test_pairs_to_check_grow_with_the_names(spark):
    met = []
    for n in (300, 3000):
        names = spark.createDataFrame([(f"{i * 7919 % 1000003:06d} Community Hospital Trust",) for i in range(n)], "left string")
        keys = near_text._shortened(names, "left", 1)
        met.append(keys.join(keys.withColumnRenamed("left", "right"), "key").select("left", "right").distinct().count())
    assert met[1] < 15 * met[0]


def test_the_index_of_shortened_names_is_not_broadcast(spark, workdir):
    sides = []
    for side in ("left", "right"):
        spark.createDataFrame([("North Trust",), ("Nort Trust",)], f"{side} string").write.parquet(f"{workdir}/{side}")
        sides.append(spark.read.parquet(f"{workdir}/{side}"))
    joins = near_text.near_pairs(*sides, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key#" in joins and "BroadcastHashJoin [key#" not in joins


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_suggested_locations_match_comparing_all_names(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    listed = {(r["name"].replace("STP: ", "ICS: "), r["latitude"], r["longitude"]) for r in
              spark.read.parquet(f"{folder}/organisations.parquet").collect() if None not in (r["latitude"], r["longitude"])}
    wanted = [r["name"] for r in jobs.unlocated_organisations(spark, folder).collect()]
    import pandas as pd
    names = sorted({n for n, *_ in listed} | set(wanted))
    form = dict(zip(names, _normalise_spelling.func(pd.Series(names))))
    expected = {(w, *place, edits(form[w], form[place[0]])) for w in wanted for place in listed
                if abs(len(form[w]) - len(form[place[0]])) <= 2 and edits(form[w], form[place[0]]) <= 2}
    found = [tuple(r) for r in jobs.organisation_location_suggestions(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def slowly(ring, keep):
    own = ring[:-1] if len(ring) > 1 and ring[0] == ring[-1] else list(ring)
    while len(own) > max(3, ceil(Fraction(str(keep)) * (len(ring) - (len(ring) > 1 and ring[0] == ring[-1])))):
        areas_ = [simplify._area(own[i - 1], own[i], own[(i + 1) % len(own)]) for i in range(len(own))]
        own.pop(areas_.index(min(areas_)))
    return own + own[:1]


def test_thinned_rings_equal_measuring_every_triangle_again():
    rng = random.Random(2)
    for _ in range(300):  # few different coordinates, so that many triangles are equal
        ring = [[float(rng.randint(0, 4)), float(rng.randint(0, 4))] for _ in range(rng.randint(1, 30))]
        ring += ring[:1] if rng.random() < 0.8 else []
        for keep in (0.1, 0.2141, 0.5, 1):
            assert simplify.simplified_ring(ring, keep) == slowly(ring, keep)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_simplified_boundaries_match_their_rings(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    scanned = {(r["source_file"], r["feature_no"]): r for r in jobs.geojson_feature_scan(spark, folder).collect() if r["geom_type"]}
    found = jobs.boundary_simplification(spark, folder).collect()
    assert len(found) == len(scanned)
    for r in found:
        before = scanned[r["source_file"], r["feature_no"]]["coordinates"]
        assert r["coordinates"] == [[slowly(ring, simplify.KEEP.get(r["layer"], 1)) for ring in part] for part in before]
        assert r["vertices_before"] == sum(len(ring) for part in before for ring in part)
        assert r["vertices_after"] == sum(len(ring) for part in r["coordinates"] for ring in part) <= r["vertices_before"] + 1


def test_gaps_are_filled_from_small_areas(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    scanned = table([("f", 2, "la", "E1", "Later"), ("f", 1, "la", "E1", "Eastwold"), ("f", 3, "la", "E2", "North Eastwold"),
                     ("f", 4, "la", "E3", "Empty"), ("f", 5, "la", None, "x"), ("f", 6, "lsoa", "E9", "y")],
                    "source_file string, feature_no int, layer string, code string, name string")
    imd = table([("a", "Eastwold 001A"), ("b", "Eastwold 002"), ("c", "North Eastwold 001"), ("d", "Empty 1")], "code string, name string")
    shares = table([("a", 100, 10.0), ("b", 300, 50.0), ("c", 10, None), ("d", 0, 5.0)], "code string, all_residents long, bame_pct double")
    age = table([("a", 1, 1, 1, 1), ("b", 5, 5, 5, None), ("c", 0, 0, 0, 3), ("d", 0, 0, 0, 0)],
                "code string, age_0_24 long, age_25_49 long, age_50_64 long, age_65_plus long")
    own = table([("E2", 7.0), ("E3", None)], "code string, bame_pct double")
    older = table([("E2", 20.0)], "code string, pct_65_plus double")
    found = {tuple(r) for r in areas.district_profile_gap_fill(scanned, older, own, imd, shares, age).collect()}
    assert found == {("E1", "Eastwold", 40.0, "small_areas", 25.0, "small_areas"),
                     ("E2", "North Eastwold", 7.0, "district", 20.0, "district"), ("E3", "Empty", None, None, None, None)}


def test_all_white_space_around_a_name_goes(spark):
    assert spark.range(1).selectExpr("'  a b  \n' as x").select(strip_space("x")).first()[0] == "a b"
