"""Project and portfolio pages: which organisations each selection shows.

A project P shows every organisation whose project list contains P as a
substring, joined by name to the report lines whose project name contains P.
The list itself is never searched: since list entries are project names
joined by '<br>', a list contains P exactly when one of its lines' project
names does, as long as P is at least three characters long and holds no
'<', '>' or line break. Such names are decided through the (organisation
name, matched name) and (project, containing project) pairs, both over
distinct names. The few other names are checked against the lists directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascope.functions.stages import VIEW_STAGE_LABELS, label_of
from areascope.operators.joins import Measured, join_small, measure
from areascope.operators.matching import contains_pairs, prefix_pairs
from areascope.plans.organisations import name_matches
from areascope.session import materialize

VIEW_COLUMNS = ["selected_project", "name", "latitude", "longitude", "project_name", "interest",
                "view_stage_number"]


def _safe_key(col):
    return (F.length(col) >= 3) & ~col.rlike("[<>\n]")


def searched_in_lists(project: str | None) -> bool:
    """Whether organisations' whole lists must be searched for a project name, as lines cannot decide it."""
    return project is not None and (len(project) < 3 or any(c in project for c in "<>\n"))


def project_pairs(cleaned: DataFrame, match: str = "contains") -> DataFrame:
    """(selected_project, project_name): distinct project names containing each one."""
    names = cleaned.select(F.col("project_name")).where(F.col("project_name").isNotNull()).distinct()
    if match == "exact":
        return names.select(F.col("project_name").alias("selected_project"), "project_name")
    if match != "contains":
        raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")
    pairs = contains_pairs(names.select(F.col("project_name").alias("key")),
                           names.select(F.col("project_name").alias("text")))
    return pairs.select(F.col("key").alias("selected_project"), F.col("text").alias("project_name"))


def project_view(summary: DataFrame, cleaned: DataFrame, lists: DataFrame | None = None,
                 match: str = "contains", pairs: Measured | None = None) -> DataFrame:
    """For each project, its organisations' points and the matching lines.

    ``lists`` holds (name, projects) per distinct organisation name; it is
    only read for project names that cannot be decided line by line.
    ``pairs`` may carry the measured ``name_matches`` of the summary's names.
    """
    pp = measure(project_pairs(cleaned, match))
    matched = (pairs or measure(name_matches(summary, cleaned))).df   # (name, matched_name)
    name_proj = cleaned.select(F.col("name").alias("matched_name"), "project_name") \
        .where(F.col("matched_name").isNotNull() & F.col("project_name").isNotNull()).distinct()
    org_proj = matched.join(name_proj, "matched_name").select("name", "project_name").distinct()
    if match == "exact":
        qualifying = org_proj.select("name", F.col("project_name").alias("selected_project"))
    else:
        safe = pp.df.where(_safe_key(F.col("selected_project")))
        qualifying = org_proj.join(safe, "project_name").select("name", "selected_project")
        odd = measure(pp.df.select("selected_project").distinct()
                      .where(~_safe_key(F.col("selected_project"))), "list-searched-projects")
        if lists is not None and odd.rows:
            by_list = (join_small(lists.select("name", "projects"), odd,
                                  F.instr(F.col("projects"), F.col("selected_project")) > 0)
                       .select("name", "selected_project"))
            qualifying = qualifying.unionByName(by_list)
    qualifying = qualifying.distinct()
    points = (summary.where(F.col("name").isNotNull())
              .select("name", "latitude", "longitude")
              .join(qualifying, "name"))                          # one row per listing and project
    lines = (cleaned.where(F.col("name").isNotNull())
             .select("name", "project_name", "interest", "view_stage_number"))
    selected_lines = join_small(lines, pp, "project_name")
    view = join_small(selected_lines, points, ["selected_project", "name"])
    return view.select(*VIEW_COLUMNS,
                       label_of(F.col("view_stage_number"), VIEW_STAGE_LABELS).alias("view_stage_label"))


def single_project_view(summary: DataFrame, cleaned: DataFrame, project: str | None,
                        lists: DataFrame | None = None) -> DataFrame:
    """The project page of one project, built from only the lines it takes in.

    ``lists`` is needed for the names that ``searched_in_lists`` tells. A null
    project, or one that no line has, gives no rows.
    """
    selected = F.lit(project).cast("string")
    own = cleaned.where(F.contains("project_name", selected))
    return project_view(summary, own, lists).where(F.col("selected_project") == selected)


def portfolio_pairs(cleaned: DataFrame, projects: DataFrame, match: str = "prefix") -> DataFrame:
    """(selected_portfolio, selected_project) for the portfolio selector."""
    portfolios = cleaned.select(F.col("portfolio").alias("key")).where(F.col("key").isNotNull()).distinct()
    if match == "prefix":
        pairs = prefix_pairs(portfolios, projects.select(F.col("selected_project").alias("text")))
        return pairs.select(F.col("key").alias("selected_portfolio"), F.col("text").alias("selected_project"))
    if match != "exact":
        raise ValueError(f"match must be 'prefix' or 'exact', not {match!r}")
    own = cleaned.select(F.col("portfolio").alias("selected_portfolio"),
                         F.col("project_name").alias("selected_project")).distinct()
    own = own.where(F.col("selected_project").startswith(F.concat(F.col("selected_portfolio"), F.lit(" - "))))
    return own.join(projects.select("selected_project").distinct(), "selected_project")


def portfolio_view(view: DataFrame, cleaned: DataFrame, match: str = "prefix") -> DataFrame:
    """Project-page points of every project each portfolio selects."""
    projects = view.select("selected_project").distinct()
    pairs = portfolio_pairs(cleaned, projects, match)
    out = join_small(view, pairs, "selected_project")
    return out.select("selected_portfolio", "selected_project", "name", "latitude", "longitude",
                      "project_name", "interest", "view_stage_number")


def portfolio_projects(cleaned: DataFrame) -> DataFrame:
    """Projects each portfolio selector shows, flagged when they are its own.

    The report is read once, for its distinct pairs of portfolio and project.
    """
    listed = materialize(cleaned.select("portfolio", "project_name").distinct(), "portfolio-projects")
    portfolios = listed.select(F.col("portfolio").alias("key")).where(F.col("key").isNotNull()).distinct()
    names = listed.select(F.col("project_name").alias("text")).where(F.col("text").isNotNull()).distinct()
    pairs = prefix_pairs(portfolios, names).select(F.col("key").alias("portfolio"), F.col("text").alias("project"))
    own = (listed.select("portfolio", F.col("project_name").alias("project"))
           .where(F.col("portfolio").isNotNull() & F.col("project").isNotNull())
           .withColumn("own", F.lit(True)))
    return (pairs.join(own, ["portfolio", "project"], "left")
            .select("portfolio", "project", F.coalesce("own", F.lit(False)).alias("own")))


def project_membership(view: DataFrame) -> DataFrame:
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (view.where(F.col("name").isNotNull())
            .groupBy("selected_project", "name")
            .agg(F.count("*").alias("lines"), F.max(located).alias("located")))


def project_reach(view: DataFrame) -> DataFrame:
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    per_name = (view.groupBy("selected_project", "name")
                .agg(F.count("*").alias("_lines"), F.max(located).alias("_located"),
                     F.max("view_stage_number").alias("_stage")))
    named = F.col("name").isNotNull()
    return (per_name.groupBy("selected_project")
            .agg(F.sum(named.cast("long")).alias("organisations"),
                 F.sum((named & F.col("_located")).cast("long")).alias("located_organisations"),
                 F.sum("_lines").alias("lines"),
                 F.max("_stage").alias("max_view_stage")))


def project_name_overlaps(cleaned: DataFrame) -> DataFrame:
    """Ordered pairs where one project name occurs inside another."""
    lines = materialize(cleaned.where(F.col("project_name").isNotNull()).groupBy("project_name")
                        .agg(F.count("*").alias("containing_lines")), "project-lines")
    pairs = project_pairs(lines).where(F.col("selected_project") != F.col("project_name"))
    return (pairs.join(lines, "project_name")
            .select(F.col("selected_project").alias("project"),
                    F.col("project_name").alias("containing_project"),
                    F.col("containing_lines").cast("long")))


# ---------------------------------------------------------- reference SQL
# Brute force: every project name is searched for in every organisation's
# full project list and in every report line's project name.

def _view_ctes() -> str:
    from areascope.plans.organisations import SUMMARY_CTES
    return SUMMARY_CTES + """,
projs AS (SELECT DISTINCT project_name AS p FROM cleaned WHERE project_name IS NOT NULL),
pview AS (
  SELECT pr.p AS selected_project, s.name, s.latitude, s.longitude, cr.project_name, cr.interest,
         cr.view_stage_number,
         list_extract(['No Information', 'Knowledge', 'Interest', 'Decision: No', 'Decision: Yes',
                       'Implementation', 'Adoption', 'Spread'], cr.view_stage_number + 1) AS view_stage_label
  FROM projs pr
  JOIN summary s ON contains(s.projects, pr.p)
  JOIN cleaned cr ON cr.name = s.name AND contains(cr.project_name, pr.p))"""


VIEW_CTES = _view_ctes()

PROJECT_VIEW_SQL = VIEW_CTES + "\nSELECT * FROM pview"

SINGLE_PROJECT_VIEW_SQL = VIEW_CTES + """
SELECT * FROM pview WHERE selected_project = (SELECT min(project_name) FROM cleaned)"""

PORTFOLIO_VIEW_SQL = VIEW_CTES + """
, ports AS (SELECT DISTINCT portfolio FROM cleaned WHERE portfolio IS NOT NULL)
SELECT q.portfolio AS selected_portfolio, v.selected_project, v.name, v.latitude, v.longitude, v.project_name,
       v.interest, v.view_stage_number
FROM ports q JOIN pview v ON starts_with(v.selected_project, q.portfolio)"""

PORTFOLIO_PROJECTS_SQL = VIEW_CTES + """
, ports AS (SELECT DISTINCT portfolio FROM cleaned WHERE portfolio IS NOT NULL),
own AS (SELECT DISTINCT portfolio, project_name FROM cleaned)
SELECT q.portfolio, pr.p AS project,
       EXISTS (SELECT 1 FROM own o WHERE o.portfolio = q.portfolio AND o.project_name = pr.p) AS own
FROM ports q JOIN projs pr ON starts_with(pr.p, q.portfolio)"""

PROJECT_MEMBERSHIP_SQL = VIEW_CTES + """
SELECT selected_project, name, count(*) AS lines,
       bool_or(latitude IS NOT NULL AND longitude IS NOT NULL) AS located
FROM pview WHERE name IS NOT NULL GROUP BY selected_project, name"""

PROJECT_REACH_SQL = VIEW_CTES + """
SELECT selected_project, count(DISTINCT name) AS organisations,
       count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN name END) AS located_organisations,
       count(*) AS lines, max(view_stage_number) AS max_view_stage
FROM pview GROUP BY selected_project"""

PROJECT_NAME_OVERLAPS_SQL = VIEW_CTES + """
, lines AS (SELECT project_name, count(*) AS n FROM cleaned GROUP BY project_name)
SELECT a.p AS project, b.p AS containing_project, l.n AS containing_lines
FROM projs a JOIN projs b ON contains(b.p, a.p) AND a.p <> b.p JOIN lines l ON l.project_name = b.p"""
