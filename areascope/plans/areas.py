"""The overall map: area statistics, choropleth layers, regions and points.

Area tables join boundary features to census statistics by exact area code,
one row per surviving feature. Geometry stays out of these joins and is
attached once, by code, when a layer needs polygons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.functions.metrics import deprivation_label, equal_band, percent_of_total, row_total
from areascope.operators.aggregates import capped_max
from areascope.operators.geometry import points_in_polygons

AGE_BANDS = ["age_0_24", "age_25_49", "age_50_64", "age_65_plus"]

# District names left off the overall map (case-sensitive substrings).
EXCLUDED_DISTRICTS = ["Kelverdale", "Hollinbury", "Marston Fenwick", "Ruddington Vale", "Eastwold"]
EXCLUDED_CODE_PREFIX = "E09"

# Boundary region names and the health-system region names they are shown as.
REGION_ALIASES = {
    "Marshvale and Orwick Health and Care Partnership": "ICS: Marshvale and Orwick",
    "Fenbridge and Saxwold": "ICS: Fenbridge and Saxwold",
    "Kettleby, Dunmouth and Stanford": "ICS: Kettleby and Dunmouth",
    "North Yarwick and Coltham": "ICS: North Yarwick",
    "Hollin and West Brammerton": "ICS: Hollin and West Brammerton",
}

LEVEL_LAYER = {"LA": "la", "LSOA": "lsoa", "ICS": "ics"}


def layer_features(scanned: DataFrame, layer: str) -> DataFrame:
    return scanned.where(F.col("layer") == layer)


def age_shares(age: DataFrame) -> DataFrame:
    population = row_total(*[F.col(c) for c in AGE_BANDS])
    return age.select("code", population.cast("long").alias("population"),
                      percent_of_total(F.col("age_65_plus"), population).alias("pct_65_plus"))


def lsoa_profile(scanned: DataFrame, ethnicity: DataFrame, age: DataFrame, imd: DataFrame) -> DataFrame:
    """Small areas present in the boundaries and all three census tables."""
    feats = layer_features(scanned, "lsoa").select("code")
    joined = (feats.join(ethnicity.select("code", "bame_pct"), "code")
              .join(age_shares(age), "code")
              .join(imd.select("code", "name", "imd_decile"), "code"))
    return joined.select("code", "name", "bame_pct", "population", "pct_65_plus", "imd_decile")


def la_profile(scanned: DataFrame, imd: DataFrame, population: DataFrame, ethnicity: DataFrame,
               patterns: list[str] = EXCLUDED_DISTRICTS) -> DataFrame:
    """Districts present in the boundaries and all three tables, less exclusions."""
    feats = layer_features(scanned, "la").select("code", "name")
    joined = (feats.join(imd.select("code", "income_quintile"), "code")
              .join(population.select("code", "pct_65_plus"), "code")
              .join(ethnicity.select("code", "bame_pct"), "code"))
    excluded = F.lit(False)
    for p in patterns:
        excluded = excluded | F.col("name").contains(p)
    keep = ~F.col("code").startswith(EXCLUDED_CODE_PREFIX) & F.col("name").isNotNull() & ~excluded
    return joined.where(keep).select("code", "name", "income_quintile", "bame_pct", "pct_65_plus")


def district_profile_gap_fill(scanned: DataFrame, population: DataFrame, ethnicity: DataFrame, imd: DataFrame,
                              lsoa_ethnicity: DataFrame, age: DataFrame) -> DataFrame:
    """Every district's ethnic-minority and older share, from its small areas where its own figure is missing.

    A small area belongs to the district that its name without the last word
    gives. Each figure's source is named: ``district``, ``small_areas`` or null.
    """
    first = F.min_by("name", F.struct("source_file", "feature_no")).alias("name")
    districts = scanned.where((F.col("layer") == "la") & F.col("code").isNotNull()).groupBy("code").agg(first)
    small = imd.select("code", F.regexp_replace("name", " [^ ]*\\z", "").alias("name"))
    share = F.sum(F.col("bame_pct") * F.col("all_residents")) / F.nullif(F.sum("all_residents").cast("double"), F.lit(0.0))
    by_residents = (small.join(lsoa_ethnicity.where(F.col("bame_pct").isNotNull()), "code").groupBy("name")
                    .agg(share.alias("small_bame")))
    people = row_total(*[F.col(c) for c in AGE_BANDS])
    older = 100 * F.sum("age_65_plus") / F.nullif(F.sum(people).cast("double"), F.lit(0.0))
    by_age = small.join(age.dropna(subset=AGE_BANDS), "code").groupBy("name").agg(older.alias("small_older"))
    joined = (districts.join(ethnicity.select("code", "bame_pct"), "code", "left")
              .join(population.select("code", "pct_65_plus"), "code", "left")
              .join(by_residents, "name", "left").join(by_age, "name", "left"))

    def source(own, other):
        return F.when(F.col(own).isNotNull(), "district").when(F.col(other).isNotNull(), "small_areas")

    return joined.select("code", "name", F.coalesce("bame_pct", "small_bame").alias("bame_pct"),
                         source("bame_pct", "small_bame").alias("bame_source"),
                         F.coalesce("pct_65_plus", "small_older").alias("pct_65_plus"),
                         source("pct_65_plus", "small_older").alias("age_source"))


def _coverage(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    tagged = None
    for flag, df in sources:
        part = df.select("code").where(F.col("code").isNotNull()).distinct().withColumn("_src", F.lit(flag))
        tagged = part if tagged is None else tagged.unionByName(part)
    flags = [F.max(F.col("_src") == flag).alias(flag) for flag, _ in sources]
    per_code = tagged.groupBy("code").agg(*flags)
    all_present = F.lit(True)
    for flag, _ in sources:
        all_present = all_present & F.col(flag)
    return per_code.where(~all_present)


def lsoa_coverage_gaps(scanned, ethnicity, age, imd) -> DataFrame:
    return _coverage([("in_boundaries", layer_features(scanned, "lsoa")), ("in_ethnicity", ethnicity),
                      ("in_age", age), ("in_imd", imd)]) \
        .select("code", "in_boundaries", "in_ethnicity", "in_age", "in_imd")


def la_coverage_gaps(scanned, imd, population, ethnicity) -> DataFrame:
    feats = layer_features(scanned, "la")
    gaps = _coverage([("in_boundaries", feats), ("in_imd", imd), ("in_population", population),
                      ("in_ethnicity", ethnicity)])
    ordered = F.struct("source_file", "feature_no")
    names = [feats.where(F.col("name").isNotNull()).groupBy("code").agg(F.min_by("name", ordered).alias("_n0"))]
    for i, df in enumerate([imd, population, ethnicity], start=1):
        names.append(df.where(F.col("name").isNotNull()).groupBy("code").agg(F.first("name").alias(f"_n{i}")))
    out = gaps
    for n in names:
        out = out.join(n, "code", "left")
    return out.select("code", F.coalesce("_n0", "_n1", "_n2", "_n3").alias("name"),
                      "in_boundaries", "in_imd", "in_population", "in_ethnicity")


def rename_regions(col, aliases: dict[str, str] = REGION_ALIASES):
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col), col)


def listed_regions(scanned: DataFrame, locations: DataFrame,
                   aliases: dict[str, str] = REGION_ALIASES) -> DataFrame:
    """Region features (renamed) whose name is in the location list: (name, code)."""
    regions = layer_features(scanned, "ics").select(rename_regions(F.col("name"), aliases).alias("name"), "code")
    return regions.join(locations.select("name").distinct(), "name", "left_semi")


def ics_summary(scanned: DataFrame, locations: DataFrame, summary: DataFrame,
                aliases: dict[str, str] = REGION_ALIASES) -> DataFrame:
    """Listed regions with their own organisation row's count, point and list.

    ``summary`` needs name and project_count, and projects when it is to be
    shown; without it the column is null.
    """
    regions = listed_regions(scanned, locations, aliases)
    listed = locations.select("name", "longitude", "latitude")
    projects = F.col("projects") if "projects" in summary.columns else F.lit(None).cast("string").alias("projects")
    return (regions.join(summary.select("name", "project_count", projects), "name")
            .join(listed, "name")
            .select("name", "code", "project_count", "longitude", "latitude", "projects"))


def ics_highlight(ics: DataFrame) -> DataFrame:
    """Per chosen region, every listed region flagged 1 if it is the chosen one.

    The choices are the dropdown's entries, one per listed region of the
    locations table, so the set brought to the driver stays that small
    whatever the report volume.
    """
    chosen = ics.select(F.collect_set("name")).scalar()
    return (ics.select("name", "code", F.explode(chosen).alias("selected_ics"))
            .select("selected_ics", "name", "code",
                    (F.col("name") == F.col("selected_ics")).cast("int").alias("flag")))


def ics_color_scale(ics: DataFrame, cap: int = 8) -> DataFrame:
    m = ics.select(F.coalesce(capped_max(F.col("project_count"), cap), F.lit(0))).scalar()
    return ics.select("name", "code", "project_count",
                      (F.least(F.col("project_count"), m) + 1).cast("int").alias("band"),
                      (m + 1).cast("int").alias("max_band"))


def area_layers(la: DataFrame, lsoa: DataFrame, ics: DataFrame) -> DataFrame:
    """The seven choropleth layers in one long table."""
    def long(df, level, metrics):
        stack = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                    for m in metrics]))
        return df.select(F.lit(level).alias("level"), F.col("code").alias("area_key"),
                         F.col("name").alias("area_name"), stack.alias("_m")) \
            .select("level", "area_key", "area_name", "_m.metric", "_m.value")
    return (long(la, "LA", ["income_quintile", "bame_pct", "pct_65_plus"])
            .unionByName(long(lsoa, "LSOA", ["imd_decile", "bame_pct", "pct_65_plus"]))
            .unionByName(long(ics, "ICS", ["project_count"])))


def first_features(scanned: DataFrame) -> DataFrame:
    """Per (layer, code), the first feature with a geometry by (source_file, feature_no)."""
    ordered = F.struct("source_file", "feature_no")
    return (scanned.where(F.col("geom_type").isNotNull() & F.col("code").isNotNull())
            .groupBy("layer", "code")
            .agg(F.min_by(F.struct("geom_type", "coordinates", "name"), ordered).alias("_g")))


def area_layer_geometry(layers: DataFrame, scanned: DataFrame) -> DataFrame:
    """Each distinct layer value with its own area's polygon, matched by code."""
    level_map = F.create_map(*[F.lit(x) for kv in LEVEL_LAYER.items() for x in kv])
    keyed = layers.distinct().withColumn("layer", F.try_element_at(level_map, F.col("level")))
    geoms = first_features(scanned).withColumnRenamed("code", "area_key")
    return keyed.join(geoms, ["layer", "area_key"]).select(
        "level", "area_key", "area_name", "metric", "value",
        F.col("_g.geom_type").alias("geom_type"), F.col("_g.coordinates").alias("coordinates"))


def area_color_bands(layers: DataFrame) -> DataFrame:
    """Band and legend label of the deprivation layers."""
    sizes = F.create_map(F.lit("imd_decile"), F.lit(10), F.lit("income_quintile"), F.lit(5))
    dep = layers.where(F.col("metric").isin("imd_decile", "income_quintile"))
    ranges = dep.groupBy("metric").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    n = F.element_at(sizes, F.col("metric"))
    return (dep.join(F.broadcast(ranges), "metric")
            .select("level", "area_key", "metric", "value",
                    equal_band(F.col("value"), F.col("_lo"), F.col("_hi"), n).alias("band"),
                    deprivation_label(F.col("value"), n).alias("label")))


# Labels of the metrics in hover text, by map level.
HOVER_LABELS = {("LA", "income_quintile"): "IncDep Quintile: ", ("LA", "bame_pct"): "% BAME: ",
                ("LA", "pct_65_plus"): "Over 65 %: ", ("LSOA", "imd_decile"): "IMD Decile: ",
                ("LSOA", "bame_pct"): "% BAME: ", ("LSOA", "pct_65_plus"): "Population over 65: "}


def plain_number(value: Column) -> Column:
    """The shortest decimal text of a double, without exponent and without a point for whole numbers."""
    text = value.cast("string")
    spelled = F.when(text.contains("E"), text.cast("decimal(38,18)").cast("string")).otherwise(text)
    return F.when(value == 0, F.lit("0")).when(spelled.contains("."), F.regexp_replace(spelled, "\\.?0+$", "")).otherwise(spelled)


def area_hover_text(la: DataFrame, lsoa: DataFrame, ics: DataFrame) -> DataFrame:
    """Hover text of each area on the choropleth and region highlight layers.

    Regions show their project count and list, other areas a labelled value.
    An area without a name or value has no text.
    """
    layers = area_layers(la, lsoa, ics).where(F.col("level") != "ICS")
    labels = F.create_map(*[F.lit(x) for (level, metric), said in HOVER_LABELS.items() for x in (f"{level} {metric}", said)])
    label = F.element_at(labels, F.concat_ws(" ", "level", "metric"))
    title = lambda name: F.concat(F.lit("<b>"), name, F.lit("</b><br>"))
    choropleth = layers.select("level", "area_key", "metric", F.concat(
        title(F.col("area_name")), F.lit("<br>"), label, plain_number(F.col("value"))).alias("hover"))
    regions = ics.select(F.lit("ICS").alias("level"), F.col("code").alias("area_key"), "name", F.concat(
        title(F.col("name")), F.lit("Project Number: "), F.col("project_count").cast("string"), F.lit("<br><br>"),
        F.col("projects")).alias("hover"))
    chosen = ics_highlight(ics).select(F.col("name").alias("_name"), F.col("code").alias("_code"),
                                       F.col("selected_ics").alias("metric")).distinct()
    highlights = regions.join(chosen, F.col("name").eqNullSafe(F.col("_name")) & F.col("area_key").eqNullSafe(F.col("_code")))
    columns = ["level", "area_key", "metric", "hover"]
    return (choropleth.unionByName(regions.withColumn("metric", F.lit("project_count")).select(columns))
            .unionByName(highlights.select(columns)))


QUANTILE_METRICS = ["bame_pct", "pct_65_plus", "population", "imd_decile"]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def lsoa_metric_quantiles(lsoa: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of each small-area metric (rank error within 1/accuracy)."""
    aggs = [F.percentile_approx(F.col(m).cast("double"), DECILES, accuracy).alias(m) for m in QUANTILE_METRICS]
    row = lsoa.agg(*aggs)
    qs = F.array(*[F.lit(q) for q in DECILES])
    per_metric = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("vals"))
                                     for m in QUANTILE_METRICS]))
    return (row.select(per_metric.alias("_m"))
            .select("_m.metric", F.posexplode(qs).alias("_i", "q"), "_m.vals")
            .select("metric", "q", F.try_element_at(F.col("vals"), F.col("_i") + 1).alias("value")))


def located_points(summary: DataFrame) -> DataFrame:
    """Distinct located summary rows with their multiplicity."""
    return (summary.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy("name", "latitude", "longitude", "project_count").agg(F.count("*").alias("_copies")))


def organisation_area_assignment(summary: DataFrame, scanned: DataFrame) -> DataFrame:
    """Each located organisation with the district polygon containing it (least code)."""
    points = located_points(summary)
    polys = (layer_features(scanned, "la").where(F.col("geom_type").isNotNull() & F.col("code").isNotNull())
             .select(F.col("code").alias("la_code"), F.col("name").alias("la_name"), "coordinates"))
    keys = ["name", "latitude", "longitude", "project_count"]
    inside = points_in_polygons(points.select(*keys), polys)
    best = inside.groupBy(*keys).agg(F.min_by(F.struct("la_code", "la_name"), F.col("la_code")).alias("_la"))
    p, b = points.alias("p"), best.alias("b")
    out = p.join(b, [F.col(f"p.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left")
    return out.select(*[F.col(f"p.{k}").alias(k) for k in keys], F.col("b._la.la_code").alias("la_code"),
                      F.col("b._la.la_name").alias("la_name"),
                      F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_x")).drop("_x")


def ics_project_rollup(summary: DataFrame, scanned: DataFrame) -> DataFrame:
    """Line counts of organisations inside each region polygon (every containing one)."""
    ordered = F.struct("source_file", "feature_no")
    regions = (layer_features(scanned, "ics").where(F.col("geom_type").isNotNull())
               .groupBy("code").agg(F.min_by(F.struct("name", "coordinates"), ordered).alias("_r"))
               .select(F.col("code").alias("region_code"), F.col("_r.name").alias("region_name"),
                       F.col("_r.coordinates").alias("coordinates")))
    points = located_points(summary)
    inside = points_in_polygons(points, regions)
    sums = inside.groupBy("region_code").agg(
        F.sum("_copies").alias("organisations"),
        F.sum(F.col("project_count") * F.col("_copies")).alias("project_lines"))
    r, s = regions.alias("r"), sums.alias("s")
    return (r.join(s, F.col("r.region_code").eqNullSafe(F.col("s.region_code")), "left")
            .select(F.col("r.region_code").alias("code"), F.col("r.region_name").alias("name"),
                    F.coalesce("organisations", F.lit(0)).cast("long").alias("organisations"),
                    F.coalesce("project_lines", F.lit(0)).cast("long").alias("project_lines")))


def district_projects_vs_deprivation(la: DataFrame, assignment: DataFrame) -> DataFrame:
    firsts = la.groupBy("code").agg(F.min(F.struct("name", "income_quintile", "bame_pct", "pct_65_plus")).alias("_d"))
    activity = assignment.where(F.col("la_code").isNotNull()).groupBy(F.col("la_code").alias("code")).agg(
        F.count("*").alias("organisations"), F.sum("project_count").alias("project_lines"))
    return (firsts.join(activity, "code", "left")
            .select("code", "_d.name", "_d.income_quintile", "_d.bame_pct", "_d.pct_65_plus",
                    F.coalesce("organisations", F.lit(0)).cast("long").alias("organisations"),
                    F.coalesce("project_lines", F.lit(0)).cast("long").alias("project_lines")))


def quintile_project_summary(districts: DataFrame) -> DataFrame:
    return (districts.groupBy("income_quintile")
            .agg(F.count("*").alias("districts"), F.sum("organisations").alias("organisations"),
                 F.sum("project_lines").alias("project_lines"))
            .withColumn("lines_per_district", F.col("project_lines").cast("double") / F.col("districts")))


# ---------------------------------------------------------- reference SQL

def _area_ctes() -> str:
    from areascope.sources.geojson import FEATURE_SCAN_CTE
    excluded = " OR ".join(f"contains(f.name, '{p}')" for p in EXCLUDED_DISTRICTS)
    aliases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in REGION_ALIASES.items())
    return f"""{FEATURE_SCAN_CTE},
age_shares AS (
  SELECT code, CAST(age_0_24 + age_25_49 + age_50_64 + age_65_plus AS BIGINT) AS population,
         round_even(100.0 * (CAST(age_65_plus AS DOUBLE) / NULLIF(age_0_24 + age_25_49 + age_50_64 + age_65_plus, 0)) * 10, 0) / 10
           AS pct_65_plus
  FROM lsoa_age),
lsoa AS (
  SELECT f.code, i.name, e.bame_pct, a.population, a.pct_65_plus, i.imd_decile
  FROM features f JOIN lsoa_ethnicity e ON f.code = e.code JOIN age_shares a ON f.code = a.code
       JOIN lsoa_imd i ON f.code = i.code
  WHERE f.layer = 'lsoa'),
la AS (
  SELECT f.code, f.name, i.income_quintile, e.bame_pct, p.pct_65_plus
  FROM features f JOIN la_imd i ON f.code = i.code JOIN la_population p ON f.code = p.code
       JOIN la_ethnicity e ON f.code = e.code
  WHERE f.layer = 'la' AND NOT starts_with(f.code, 'E09') AND f.name IS NOT NULL AND NOT ({excluded})),
regions AS (
  SELECT CASE name {aliases} ELSE name END AS name, code FROM features WHERE layer = 'ics')"""


AREA_CTES = _area_ctes()

LSOA_AGE_SHARES_SQL = f"WITH {AREA_CTES}\nSELECT * FROM age_shares"
LSOA_PROFILE_SQL = f"WITH {AREA_CTES}\nSELECT * FROM lsoa"
LA_PROFILE_SQL = f"WITH {AREA_CTES}\nSELECT * FROM la"

LSOA_COVERAGE_GAPS_SQL = f"""WITH {AREA_CTES},
codes AS (SELECT code FROM features WHERE layer = 'lsoa' AND code IS NOT NULL
          UNION SELECT code FROM lsoa_ethnicity UNION SELECT code FROM lsoa_age UNION SELECT code FROM lsoa_imd),
flags AS (
  SELECT c.code,
         c.code IN (SELECT code FROM features WHERE layer = 'lsoa' AND code IS NOT NULL) AS in_boundaries,
         c.code IN (SELECT code FROM lsoa_ethnicity) AS in_ethnicity,
         c.code IN (SELECT code FROM lsoa_age) AS in_age,
         c.code IN (SELECT code FROM lsoa_imd) AS in_imd
  FROM codes c WHERE c.code IS NOT NULL)
SELECT * FROM flags WHERE NOT (in_boundaries AND in_ethnicity AND in_age AND in_imd)"""

LA_COVERAGE_GAPS_SQL = f"""WITH {AREA_CTES},
b AS (SELECT code, arg_min(name, (source_file, feature_no)) FILTER (WHERE name IS NOT NULL) AS name,
             count(*) AS n FROM features WHERE layer = 'la' AND code IS NOT NULL GROUP BY code),
codes AS (SELECT code FROM b UNION SELECT code FROM la_imd UNION SELECT code FROM la_population
          UNION SELECT code FROM la_ethnicity),
flags AS (
  SELECT c.code,
         coalesce(b.name, (SELECT min(name) FROM la_imd x WHERE x.code = c.code),
                  (SELECT min(name) FROM la_population x WHERE x.code = c.code),
                  (SELECT min(name) FROM la_ethnicity x WHERE x.code = c.code)) AS name,
         b.code IS NOT NULL AS in_boundaries,
         c.code IN (SELECT code FROM la_imd) AS in_imd,
         c.code IN (SELECT code FROM la_population) AS in_population,
         c.code IN (SELECT code FROM la_ethnicity) AS in_ethnicity
  FROM codes c LEFT JOIN b ON c.code = b.code WHERE c.code IS NOT NULL)
SELECT * FROM flags WHERE NOT (in_boundaries AND in_imd AND in_population AND in_ethnicity)"""


def _ics_ctes() -> str:
    from areascope.plans.organisations import SUMMARY_CTES
    return SUMMARY_CTES + f""",
{AREA_CTES},
ics AS (
  SELECT r.name, r.code, s.project_count, l.longitude, l.latitude, s.projects
  FROM regions r JOIN summary s ON r.name = s.name JOIN ics_locations l ON r.name = l.name),
layers AS (
  SELECT 'LA' AS level, code AS area_key, name AS area_name, m.metric, m.value
  FROM la, (VALUES ('income_quintile'), ('bame_pct'), ('pct_65_plus')) m0(metric0),
       LATERAL (SELECT m0.metric0 AS metric,
                       CAST(CASE m0.metric0 WHEN 'income_quintile' THEN income_quintile
                                            WHEN 'bame_pct' THEN bame_pct ELSE pct_65_plus END AS DOUBLE) AS value) m
  UNION ALL
  SELECT 'LSOA', code, name, m.metric, m.value
  FROM lsoa, (VALUES ('imd_decile'), ('bame_pct'), ('pct_65_plus')) m0(metric0),
       LATERAL (SELECT m0.metric0 AS metric,
                       CAST(CASE m0.metric0 WHEN 'imd_decile' THEN imd_decile
                                            WHEN 'bame_pct' THEN bame_pct ELSE pct_65_plus END AS DOUBLE) AS value) m
  UNION ALL
  SELECT 'ICS', code, name, 'project_count', CAST(project_count AS DOUBLE) FROM ics)"""


ICS_CTES = _ics_ctes()

ICS_SUMMARY_SQL = ICS_CTES + "\nSELECT * FROM ics"

ICS_HIGHLIGHT_SQL = ICS_CTES + """
SELECT s.name AS selected_ics, r.name, r.code, CAST(r.name = s.name AS INTEGER) AS flag
FROM (SELECT DISTINCT name FROM ics) s, ics r"""

ICS_COLOR_SCALE_SQL = ICS_CTES + """
, m AS (SELECT coalesce(least(greatest(CAST(max(project_count) AS INTEGER), 0), 8), 0) AS m FROM ics)
SELECT name, code, project_count, CAST(least(project_count, m.m) + 1 AS INTEGER) AS band,
       CAST(m.m + 1 AS INTEGER) AS max_band
FROM ics, m"""

AREA_LAYERS_SQL = ICS_CTES + "\nSELECT * FROM layers"

AREA_COLOR_BANDS_SQL = ICS_CTES + """
, dep AS (SELECT *, CASE metric WHEN 'imd_decile' THEN 10 ELSE 5 END AS n FROM layers
          WHERE metric IN ('imd_decile', 'income_quintile')),
rng AS (SELECT metric, min(value) AS lo, max(value) AS hi FROM dep GROUP BY metric)
SELECT d.level, d.area_key, d.metric, d.value,
       CAST(CASE WHEN d.value IS NULL THEN NULL WHEN r.hi = r.lo THEN 1
                 ELSE least(CAST(floor((d.value - r.lo) * d.n / (r.hi - r.lo)) AS INTEGER) + 1, d.n) END AS INTEGER) AS band,
       CASE WHEN d.value IS NULL THEN NULL WHEN d.value = 1 THEN 'Most Deprived'
            WHEN d.value = d.n THEN 'Least Deprived' ELSE CAST(CAST(d.value AS BIGINT) AS VARCHAR) END AS label
FROM dep d JOIN rng r ON d.metric = r.metric"""

# Containment by brute force: every ring edge as its own row, joined to each
# point whose latitude it spans, with the even-odd rule on the crossing count.
CONTAINMENT_CTES = ICS_CTES + """,
pts AS (
  SELECT row_number() OVER () AS pid, name, latitude, longitude, project_count
  FROM summary WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
ring_rows AS (
  SELECT source_file, feature_no, unnest(flatten(coordinates)) AS ring
  FROM features WHERE geom_type IS NOT NULL AND coordinates IS NOT NULL),
edges AS (
  SELECT source_file, feature_no,
         unnest(list_transform(range(1, len(ring) + 1),
                lambda i: [ring[i], ring[CASE WHEN i = 1 THEN len(ring) ELSE i - 1 END]])) AS e
  FROM ring_rows),
crossings AS (
  SELECT p.pid, e.source_file, e.feature_no,
         sum(CASE WHEN p.longitude < (e.e[2][1] - e.e[1][1]) * (p.latitude - e.e[1][2]) / (e.e[2][2] - e.e[1][2])
                                     + e.e[1][1] THEN 1 ELSE 0 END) AS n
  FROM pts p JOIN edges e ON (e.e[1][2] > p.latitude) <> (e.e[2][2] > p.latitude)
  GROUP BY p.pid, e.source_file, e.feature_no),
inside AS (SELECT pid, source_file, feature_no FROM crossings WHERE n % 2 = 1)"""

ASSIGNMENT_CTES = CONTAINMENT_CTES + """,
la_inside AS (
  SELECT i.pid, min(f.code) AS la_code, arg_min(f.name, f.code) AS la_name
  FROM inside i JOIN features f USING (source_file, feature_no)
  WHERE f.layer = 'la' AND f.code IS NOT NULL
  GROUP BY i.pid),
assignment AS (
  SELECT p.name, p.latitude, p.longitude, p.project_count, l.la_code, l.la_name
  FROM pts p LEFT JOIN la_inside l USING (pid)),
districts AS (
  SELECT d.code, d.name, d.income_quintile, d.bame_pct, d.pct_65_plus,
         (SELECT count(*) FROM assignment a WHERE a.la_code = d.code) AS organisations,
         CAST((SELECT coalesce(sum(a.project_count), 0) FROM assignment a WHERE a.la_code = d.code) AS BIGINT)
           AS project_lines
  FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY name NULLS FIRST, income_quintile NULLS FIRST,
                                     bame_pct NULLS FIRST, pct_65_plus NULLS FIRST) AS rn FROM la) d
  WHERE d.rn = 1)"""

ORGANISATION_AREA_ASSIGNMENT_SQL = ASSIGNMENT_CTES + "\nSELECT * FROM assignment"

DISTRICT_PROJECTS_VS_DEPRIVATION_SQL = ASSIGNMENT_CTES + "\nSELECT * FROM districts"

QUINTILE_PROJECT_SUMMARY_SQL = ASSIGNMENT_CTES + """
SELECT income_quintile, count(*) AS districts, sum(organisations) AS organisations,
       CAST(sum(project_lines) AS BIGINT) AS project_lines, CAST(sum(project_lines) AS DOUBLE) / count(*) AS lines_per_district
FROM districts GROUP BY income_quintile"""

ICS_PROJECT_ROLLUP_SQL = CONTAINMENT_CTES + """,
firsts AS (
  SELECT code, name, source_file, feature_no,
         row_number() OVER (PARTITION BY code ORDER BY source_file, feature_no) AS rn
  FROM features WHERE layer = 'ics' AND geom_type IS NOT NULL)
SELECT r.code, r.name, count(p.pid) AS organisations, CAST(coalesce(sum(p.project_count), 0) AS BIGINT) AS project_lines
FROM firsts r LEFT JOIN inside i USING (source_file, feature_no) LEFT JOIN pts p USING (pid)
WHERE r.rn = 1
GROUP BY r.code, r.name, r.source_file, r.feature_no"""

AREA_LAYER_GEOMETRY_SQL = ICS_CTES + """,
firsts AS (
  SELECT layer, code, geom_type, coordinates,
         row_number() OVER (PARTITION BY layer, code ORDER BY source_file, feature_no) AS rn
  FROM features WHERE geom_type IS NOT NULL AND code IS NOT NULL)
SELECT l.level, l.area_key, l.area_name, l.metric, l.value, f.geom_type, f.coordinates
FROM (SELECT DISTINCT * FROM layers) l
JOIN firsts f ON f.rn = 1 AND f.code = l.area_key AND f.layer = lower(l.level)"""

DISTRICT_PROFILE_GAP_FILL_SQL = """WITH features AS (
  SELECT source_file, feature_no, json_extract_string(feature, '$.properties.LAD21CD') AS code,
         json_extract_string(feature, '$.properties.LAD21NM') AS name
  FROM boundaries WHERE json_valid(feature) AND json_extract_string(CASE WHEN json_valid(feature) THEN feature END, '$.type') = 'Feature'
       AND NOT json_exists(feature, '$.properties.LSOA11CD')),
districts AS (
  SELECT code, name FROM features WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY source_file, feature_no) = 1),
small AS (SELECT code, regexp_replace(name, ' [^ ]*$', '') AS district FROM lsoa_imd)
SELECT d.code, d.name, coalesce(e.bame_pct, b.share) AS bame_pct,
       CASE WHEN e.bame_pct IS NOT NULL THEN 'district' WHEN b.share IS NOT NULL THEN 'small_areas' END AS bame_source,
       coalesce(p.pct_65_plus, a.share) AS pct_65_plus,
       CASE WHEN p.pct_65_plus IS NOT NULL THEN 'district' WHEN a.share IS NOT NULL THEN 'small_areas' END AS age_source
FROM districts d LEFT JOIN la_ethnicity e ON e.code = d.code LEFT JOIN la_population p ON p.code = d.code
LEFT JOIN LATERAL (
  SELECT sum(x.bame_pct * x.all_residents) / nullif(sum(x.all_residents), 0) AS share
  FROM small s JOIN lsoa_ethnicity x ON x.code = s.code WHERE s.district = d.name AND x.bame_pct IS NOT NULL) b ON true
LEFT JOIN LATERAL (
  SELECT 100.0 * sum(x.age_65_plus) / nullif(sum(x.age_0_24 + x.age_25_49 + x.age_50_64 + x.age_65_plus), 0) AS share
  FROM small s JOIN lsoa_age x ON x.code = s.code
  WHERE s.district = d.name AND x.age_0_24 + x.age_25_49 + x.age_50_64 + x.age_65_plus IS NOT NULL) a ON true"""
