from areascope.plans import areas


def test_hover_text_of_regions_and_areas(spark):
    la = spark.createDataFrame([("E1", "East", 3, 12.5, 20.0), ("E2", None, 1, 1.0, None)],
                               "code string, name string, income_quintile int, bame_pct double, pct_65_plus double")
    lsoa = spark.createDataFrame([("L1", "East 1", 10, 0.0, 0.00001)],
                                 "code string, name string, imd_decile int, bame_pct double, pct_65_plus double")
    ics = spark.createDataFrame([("I1", "ICS: East", 2, "A<br>B"), ("I2", "ICS: West", 0, "")],
                                "code string, name string, project_count bigint, projects string")
    got = {(r["level"], r["area_key"], r["metric"]): r["hover"] for r in areas.area_hover_text(la, lsoa, ics).collect()}
    east, west = "<b>ICS: East</b><br>Project Number: 2<br><br>A<br>B", "<b>ICS: West</b><br>Project Number: 0<br><br>"
    assert got == {
        ("LA", "E1", "income_quintile"): "<b>East</b><br><br>IncDep Quintile: 3",
        ("LA", "E1", "bame_pct"): "<b>East</b><br><br>% BAME: 12.5",
        ("LA", "E1", "pct_65_plus"): "<b>East</b><br><br>Over 65 %: 20",
        **{("LA", "E2", m): None for m in ("income_quintile", "bame_pct", "pct_65_plus")},
        ("LSOA", "L1", "imd_decile"): "<b>East 1</b><br><br>IMD Decile: 10",
        ("LSOA", "L1", "bame_pct"): "<b>East 1</b><br><br>% BAME: 0",
        ("LSOA", "L1", "pct_65_plus"): "<b>East 1</b><br><br>Population over 65: 0.00001",
        **{("ICS", code, metric): text for code, text in (("I1", east), ("I2", west))
           for metric in ("project_count", "ICS: East", "ICS: West")}}
