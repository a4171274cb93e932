"""Organisation tables: counts, pattern-matched project lists and checks.

An organisation's project list holds the projects of every report line whose
organisation name contains a match of the organisation's own name read as a
regular expression (so 'Trust A' also takes in 'Trust AB', and a name with
parentheses may not match itself). Matching runs over distinct names only;
report lines are joined back to the matched names afterwards.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areascope.functions.text import BREAK, newline_to_break, rename_region
from areascope.operators.aggregates import integer_range, ordered_concat
from areascope.operators.components import connected_components
from areascope.operators.joins import Measured, join_small, measure
from areascope.operators.matching import invalid_patterns, regex_pairs, valid_pattern
from areascope.operators.near_text import near_pairs
from areascope.session import materialize


def organisation_counts_joined(organisations: DataFrame, counts: DataFrame,
                               normalize_first: bool = False) -> DataFrame:
    """Full outer join of the organisation list with line counts, then renaming.

    Every listing keeps its name's count (0 if none); a counted name missing
    from the list appears once without coordinates. 'STP: ' becomes 'ICS: '
    after the join, so two rows may end up with one name. With
    ``normalize_first`` both sides are renamed (and the counts re-added)
    before the join, so old and new spellings meet on one row.
    """
    orgs = organisations.select("name", "latitude", "longitude", "org_type")
    if normalize_first:
        orgs = orgs.withColumn("name", rename_region(F.col("name")))
        counts = (counts.groupBy(rename_region(F.col("name")).alias("name"))
                  .agg(F.sum("project_count").alias("project_count")))
    joined = orgs.alias("o").join(counts.alias("c"), F.col("o.name") == F.col("c.name"), "full")
    return joined.select(
        rename_region(F.coalesce(F.col("o.name"), F.col("c.name"))).alias("name"),
        F.col("o.latitude").alias("latitude"), F.col("o.longitude").alias("longitude"),
        F.col("o.org_type").alias("org_type"),
        F.coalesce(F.col("c.project_count"), F.lit(0)).cast("long").alias("project_count"))


def name_matches(patterns: DataFrame, cleaned: DataFrame, match: str = "regex") -> DataFrame:
    """(name, matched_name) for each organisation name and report name it takes in."""
    names = patterns.select(F.col("name").alias("pattern")).where(F.col("pattern").isNotNull()).distinct()
    texts = cleaned.select(F.col("name").alias("text")).where(F.col("text").isNotNull()).distinct()
    if match == "exact":
        pairs = names.join(texts, F.col("pattern") == F.col("text"))
    elif match == "regex":
        pairs = regex_pairs(names, texts)
    else:
        raise ValueError(f"match must be 'regex' or 'exact', not {match!r}")
    return pairs.select(F.col("pattern").alias("name"), F.col("text").alias("matched_name"))


def project_lists(patterns: DataFrame, cleaned: DataFrame, match: str = "regex",
                  pairs: Measured | None = None) -> DataFrame:
    """Per distinct organisation name: its matched lines' projects joined by '<br>'.

    Projects are listed in (source_file, line_no) order, repeats kept, line
    breaks inside names turned into '<br>'; '' when nothing matches.
    ``pairs`` may carry already measured ``name_matches`` of the same names.
    """
    if pairs is None:
        pairs = measure(name_matches(patterns, cleaned, match))
    lines = cleaned.select(F.col("name").alias("matched_name"), "source_file", "line_no",
                           newline_to_break(F.col("project_name")).alias("project"))
    belonging = join_small(lines, pairs, "matched_name")
    listed = ordered_concat(belonging, "name", "project", ["source_file", "line_no"], BREAK)
    counted = belonging.groupBy("name").agg(F.count("*").alias("matched_lines"))
    names = patterns.select("name").where(F.col("name").isNotNull()).distinct()
    return (names.join(listed, "name", "left").join(counted, "name", "left")
            .select("name", F.coalesce("project", F.lit("")).alias("projects"),
                    F.coalesce("matched_lines", F.lit(0)).cast("long").alias("matched_lines")))


def organisation_summary(organisations: DataFrame, counts: DataFrame, cleaned: DataFrame,
                         pairs: Measured | None = None, only: DataFrame | None = None) -> DataFrame:
    """The overall page's point layer: listings, line counts and project lists.

    ``only`` (a frame with a ``name`` column) restricts the result to those
    names, so callers needing a few rows match only their patterns.
    """
    rows = organisation_counts_joined(organisations, counts)
    if only is not None:
        rows = rows.join(only.select("name").distinct(), "name", "left_semi")
    lists = project_lists(rows, cleaned, pairs=pairs).select("name", "projects")
    return (rows.join(lists, "name", "left")
            .select("name", "latitude", "longitude", "org_type", "project_count",
                    F.coalesce(F.col("projects"), F.lit("")).alias("projects")))


def organisation_point_hover(summary: DataFrame) -> DataFrame:
    hover = F.concat(F.lit("<b>"), F.col("name"), F.lit("</b><br>Project Number: "),
                     F.col("project_count").cast("string"), F.lit("<br><br>"), F.col("projects"))
    return summary.select("name", "latitude", "longitude", "project_count", hover.alias("hover"))


def organisation_count_legend(summary: DataFrame, bands: int = 11) -> DataFrame:
    """Every whole count from the least to the greatest, with its legend band."""
    lo, hi = summary.agg(F.min("project_count"), F.max("project_count")).first()
    values = integer_range(summary.sparkSession, lo, hi)
    if lo is None:
        return values.withColumn("band", F.lit(None).cast("int"))
    if hi == lo:
        band = F.lit(1)
    else:
        band = F.least(F.floor((F.col("value") - lo) * bands / (hi - lo)).cast("int") + 1, F.lit(bands))
    return values.select(F.col("value").cast("long"), band.cast("int").alias("band"))


def org_name_captures(summary: DataFrame, cleaned: DataFrame, pairs: Measured | None = None) -> DataFrame:
    """Pairs where one organisation's name, as a pattern, takes in another's lines."""
    matched = pairs.df if pairs is not None else name_matches(summary, cleaned)
    pairs = matched.where(F.col("name") != F.col("matched_name"))
    lines = cleaned.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("matched_name")) \
        .agg(F.count("*").alias("matched_lines"))
    patterns = summary.select("name").where(F.col("name").isNotNull()).distinct()
    selfm = patterns.where(valid_pattern(F.col("name"))).select(
        "name", F.regexp_like(F.col("name"), F.col("name")).alias("self_match"))
    return (pairs.join(lines, "matched_name").join(selfm, "name")
            .select(F.col("name").alias("pattern_name"), "matched_name",
                    F.col("matched_lines").cast("long"), "self_match"))


def capture_report(summary: DataFrame) -> DataFrame:
    """Organisation names that are not valid patterns, so they match nothing."""
    return invalid_patterns(summary, "name")


def name_capture_components(summary: DataFrame, cleaned: DataFrame, pairs: Measured | None = None) -> DataFrame:
    """Connected clusters of names linked by one name's pattern matching another.

    The vertices are the summary's names and the report's names. Matches
    against report names come from ``pairs`` (or are computed); only the
    summary names that never occur in the report are matched again.
    """
    matched = pairs.df if pairs is not None else name_matches(summary, cleaned)
    reported = cleaned.select("name").where(F.col("name").isNotNull()).distinct()
    listed_only = summary.select("name").where(F.col("name").isNotNull()).distinct() \
        .join(reported, "name", "left_anti")
    edges = (matched.unionByName(name_matches(summary, listed_only))
             .where(F.col("name") != F.col("matched_name"))
             .select(F.col("name").alias("src"), F.col("matched_name").alias("dst")))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").where(F.col("size") >= 2) \
        .select("name", "component", F.col("size").cast("long"))


def unlocated_organisations(organisations: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Report names (after renaming) with no located listing of the same name."""
    located = (organisations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select(rename_region(F.col("name")).alias("name")).distinct())
    lines = cleaned.where(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("lines"))
    return lines.join(located, "name", "left_anti").select("name", F.col("lines").cast("long"))


def organisation_location_check(organisations: DataFrame) -> DataFrame:
    """Listings whose coordinates cannot place them, or that disagree by name."""
    lat, lon = F.col("latitude"), F.col("longitude")
    both = lat.isNotNull() & lon.isNotNull()
    spread = (organisations.where(both)
              .groupBy("name")
              .agg(F.count_distinct(F.struct(lat, lon)).alias("_places")))
    joined = organisations.join(spread, "name", "left")
    problem = (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
               .when((lat == 0) & (lon == 0), F.lit("zero"))
               .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
               .when(F.col("_places") >= 2, F.lit("conflicting")))
    return (joined.select("name", "latitude", "longitude", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


@F.pandas_udf(T.StringType())
def _normalise_spelling(names: pd.Series) -> pd.Series:
    import re
    import unicodedata

    def norm(s):
        if s is None:
            return None
        t = unicodedata.normalize("NFKC", s).casefold().strip()
        t = re.sub(r"\s+", " ", t)
        return "ics: " + t[5:] if t.startswith("stp: ") else t
    return names.map(norm)


def org_name_variants(organisations: DataFrame, scanned: DataFrame) -> DataFrame:
    """Spellings that differ only in case, spacing or the old region prefix.

    Normalisation (NFKC, full case folding, trimming, collapsing white space,
    'stp: ' to 'ics: ') is a small Python step over distinct spellings only.
    """
    listed = organisations.select("name").where(F.col("name").isNotNull()).distinct() \
        .withColumn("in_organisations", F.lit(True))
    reported = scanned.where(F.col("name").isNotNull()).groupBy("name") \
        .agg(F.count("*").alias("report_lines"))
    spellings = listed.join(reported, "name", "full").select(
        F.col("name").alias("spelling"),
        F.coalesce("in_organisations", F.lit(False)).alias("in_organisations"),
        F.coalesce("report_lines", F.lit(0)).cast("long").alias("report_lines"))
    normed = spellings.withColumn("normalised", _normalise_spelling(F.col("spelling")))
    shared = normed.groupBy("normalised").agg(F.count("*").alias("_n")).where(F.col("_n") >= 2)
    return normed.join(shared, "normalised", "left_semi") \
        .select("spelling", "normalised", "in_organisations", "report_lines")


def location_suggestions(organisations: DataFrame, unlocated: DataFrame, max_distance: int = 2) -> DataFrame:
    """Located listings whose normalised name is at most ``max_distance`` edits from that of an unlocated name.

    Names are normalised as in ``org_name_variants`` and compared once for each distinct form.
    """
    places = (organisations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .select(rename_region(F.col("name")).alias("suggested_name"), "latitude", "longitude").distinct())
    forms = lambda names, column, form: materialize(
        names.select(column).distinct().withColumn(form, _normalise_spelling(F.col(column))), "name-forms")
    wanted, listed = forms(unlocated, "name", "left"), forms(places, "suggested_name", "right")
    near = near_pairs(wanted.select("left").distinct(), listed.select("right").distinct(), max_distance)
    return (near.join(wanted, "left").join(listed, "right").join(places, "suggested_name")
            .select("name", "suggested_name", "latitude", "longitude", "distance"))


# ---------------------------------------------------------- reference SQL
# Brute-force statements of the same results: every organisation name is
# tried as a pattern against every report line.

def _summary_ctes() -> str:
    from areascope.plans.report import REPORT_CTES
    return REPORT_CTES + """,
counts AS (SELECT name, count(*) AS project_count FROM combined WHERE name IS NOT NULL GROUP BY name),
org_rows AS (
  SELECT replace(coalesce(o.name, c.name), 'STP: ', 'ICS: ') AS name, o.latitude, o.longitude, o.org_type,
         CAST(coalesce(c.project_count, 0) AS BIGINT) AS project_count
  FROM organisations o FULL OUTER JOIN counts c ON o.name = c.name),
pats AS (SELECT DISTINCT name FROM org_rows WHERE name IS NOT NULL),
lists AS (
  SELECT p.name,
         string_agg(replace(cr.project_name, chr(10), '<br>'), '<br>' ORDER BY cr.source_file, cr.line_no) AS projects,
         count(cr.line_no) AS matched_lines
  FROM pats p LEFT JOIN cleaned cr ON regexp_matches(cr.name, p.name)
  GROUP BY p.name),
summary AS (
  SELECT r.name, r.latitude, r.longitude, r.org_type, r.project_count, coalesce(l.projects, '') AS projects
  FROM org_rows r LEFT JOIN lists l ON r.name = l.name)"""


SUMMARY_CTES = _summary_ctes()

ORGANISATION_SUMMARY_SQL = SUMMARY_CTES + "\nSELECT * FROM summary"

ORGANISATION_PROJECT_LISTS_SQL = SUMMARY_CTES + """
SELECT name, coalesce(projects, '') AS projects, CAST(matched_lines AS BIGINT) AS matched_lines FROM lists"""

ORGANISATION_POINT_HOVER_SQL = SUMMARY_CTES + """
SELECT name, latitude, longitude, project_count,
       '<b>' || name || '</b><br>Project Number: ' || CAST(project_count AS VARCHAR) || '<br><br>' || projects AS hover
FROM summary"""

ORGANISATION_COUNT_LEGEND_SQL = SUMMARY_CTES + """
, b AS (SELECT min(project_count) AS lo, max(project_count) AS hi FROM summary)
SELECT CAST(v.value AS BIGINT) AS value,
       CAST(CASE WHEN b.hi = b.lo THEN 1
                 ELSE least(CAST(floor((v.value - b.lo) * 11.0 / (b.hi - b.lo)) AS INTEGER) + 1, 11) END AS INTEGER) AS band
FROM b, generate_series(b.lo, b.hi) AS v(value)"""

ORG_NAME_CAPTURES_SQL = SUMMARY_CTES + """
, cands AS (SELECT name, count(*) AS matched_lines FROM cleaned WHERE name IS NOT NULL GROUP BY name)
SELECT p.name AS pattern_name, c.name AS matched_name, c.matched_lines,
       regexp_matches(p.name, p.name) AS self_match
FROM pats p JOIN cands c ON regexp_matches(c.name, p.name) AND c.name <> p.name"""

UNLOCATED_ORGANISATIONS_SQL = SUMMARY_CTES + """
, located AS (SELECT DISTINCT replace(name, 'STP: ', 'ICS: ') AS name FROM organisations
              WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT name, count(*) AS lines FROM cleaned
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM located)
GROUP BY name"""

ORGANISATION_LOCATION_CHECK_SQL = """WITH spread AS (
  SELECT name, count(DISTINCT (latitude, longitude)) AS places FROM organisations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY name),
checked AS (
  SELECT o.name, o.latitude, o.longitude,
         CASE WHEN o.latitude IS NULL OR o.longitude IS NULL THEN 'missing'
              WHEN o.latitude = 0 AND o.longitude = 0 THEN 'zero'
              WHEN o.latitude < -90 OR o.latitude > 90 OR o.longitude < -180 OR o.longitude > 180 THEN 'out_of_range'
              WHEN s.places >= 2 THEN 'conflicting' END AS problem
  FROM organisations o LEFT JOIN spread s ON o.name = s.name)
SELECT * FROM checked WHERE problem IS NOT NULL"""

# Components by brute force: every summary name tried as a pattern against
# every vertex name, then reachability over the undirected edges until no new
# pair appears.
NAME_CAPTURE_COMPONENTS_SQL = SUMMARY_CTES + """,
vertices AS (SELECT name FROM summary WHERE name IS NOT NULL
             UNION SELECT name FROM cleaned WHERE name IS NOT NULL),
edges AS (SELECT p.name AS a, v.name AS b FROM pats p JOIN vertices v
          ON v.name <> p.name AND regexp_matches(v.name, p.name)),
und AS (SELECT a AS x, b AS y FROM edges UNION SELECT b, a FROM edges),
reach AS (
  WITH RECURSIVE r(x, y) AS (
    SELECT x, y FROM und
    UNION
    SELECT r.x, u.y FROM r JOIN und u ON r.y = u.x)
  SELECT * FROM r),
comp AS (SELECT x AS name, least(x, min(y)) AS component FROM reach GROUP BY x)
SELECT name, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
