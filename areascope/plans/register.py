"""The project register: latest state, history, joins and reconciliation.

Merging picks, per project, the record with the greatest ModifiedOn (null
lowest), then the later request, then the greater response id, then the
later position in the response. The rule depends only on the records, so
arrival order never matters and merging the same responses again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areascope.functions.text import strip_space
from areascope.sources.odata import entity_records

RANK = ["modified_on", "requested_at", "response_id", "position"]
PROJECT_FIELDS = ["project_code", "project_name", "portfolio_name", "stage_name"]
UPSERT_COLUMNS = ["project_id", *PROJECT_FIELDS, "modified_on", "response_id"]


def project_records(responses: DataFrame, entity: str = "Project") -> DataFrame:
    recs = entity_records(responses, entity)
    return recs.select(
        F.col("r.ProjectID").alias("project_id"), F.col("r.ProjectCode").alias("project_code"),
        F.col("r.ProjectName").alias("project_name"), F.col("r.PortfolioName").alias("portfolio_name"),
        F.col("r.StageName").alias("stage_name"), F.col("r.Notes").alias("notes"),
        F.col("r.ModifiedOn").alias("modified_on"), "requested_at", "response_id", "position")


def latest_records(records: DataFrame, fields: list[str]) -> DataFrame:
    """Per project id, the record that wins the merge rule, with its rank columns."""
    best = F.max(F.struct(*[F.col(c) for c in RANK], *[F.col(c) for c in fields])).alias("_b")
    return (records.where(F.col("project_id").isNotNull()).groupBy("project_id").agg(best)
            .select("project_id", *[F.col(f"_b.{c}").alias(c) for c in RANK + fields]))


def merge_latest(current: DataFrame | None, incoming: DataFrame, fields: list[str]) -> DataFrame:
    """Merge new records into a maintained latest-state table (same columns)."""
    cols = ["project_id", *RANK, *fields]
    both = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    return latest_records(both, fields)


def odata_project_upsert(responses: DataFrame) -> DataFrame:
    state = latest_records(project_records(responses), PROJECT_FIELDS)
    return state.select(*UPSERT_COLUMNS)


def upsert_register(spark, responses: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Merge the responses into the maintained project table at ``table``.

    The stored table keeps each project's rank columns, so the merge applies
    the same newer-wins rule to stored and incoming records; merging the same
    responses again writes an identical version. Responses that carry no
    data are written to ``quarantine`` with their status.
    """
    from areascope.sources import store
    from areascope.sources.odata import quarantined_responses
    current = store.read_latest(spark, table)
    merged = merge_latest(current, project_records(responses), PROJECT_FIELDS)
    store.publish(merged, table)
    store.publish(quarantined_responses(responses, "Project"), quarantine)
    return store.read_latest(spark, table).select(*UPSERT_COLUMNS)


def extended_latest(responses: DataFrame) -> DataFrame:
    return latest_records(project_records(responses, "ProjectExtended"), ["notes"]) \
        .select("project_id", "notes", "modified_on")


def odata_entity_join(responses: DataFrame) -> DataFrame:
    from areascope.operators.joins import join_entities
    left = odata_project_upsert(responses).select("project_id", *PROJECT_FIELDS, "modified_on")
    right = extended_latest(responses).select("project_id", "notes", "modified_on")
    return join_entities(left, right, "project_id", ("_prj", "_note")).select(
        "project_id", *PROJECT_FIELDS, "modified_on_prj", "notes", "modified_on_note")


def odata_project_by_code(joined: DataFrame, code: str) -> DataFrame:
    return joined.where(F.col("project_code") == F.lit(code))


HISTORY_COLUMNS = ["project_id", "valid_from", "valid_to", "is_current", *PROJECT_FIELDS]


def history_versions(records: DataFrame) -> DataFrame:
    """Per (project, ModifiedOn), the winning record with its rank columns."""
    recs = records.where(F.col("modified_on").isNotNull() & F.col("project_id").isNotNull())
    best = F.max(F.struct(*[F.col(c) for c in RANK[1:]], *[F.col(c) for c in PROJECT_FIELDS])).alias("_b")
    return (recs.groupBy("project_id", "modified_on").agg(best)
            .select("project_id", "modified_on", *[F.col(f"_b.{c}").alias(c) for c in RANK[1:] + PROJECT_FIELDS]))


def close_versions(versions: DataFrame) -> DataFrame:
    """Validity intervals: each version ends where the next one of its project starts."""
    nxt = F.lead("modified_on").over(Window.partitionBy("project_id").orderBy("modified_on"))
    return (versions.withColumn("valid_to", nxt)
            .select("project_id", F.col("modified_on").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *PROJECT_FIELDS))


def odata_project_history(responses: DataFrame) -> DataFrame:
    """Each distinct (project, ModifiedOn) version with its validity interval."""
    return close_versions(history_versions(project_records(responses)))


def stage_durations(history: DataFrame) -> DataFrame:
    """One row per stay of a project at a stage: consecutive versions with the same stage text.

    ``history`` is that of ``odata_project_history``. A project that returns to a
    stage has two stays; a current one has no end and no duration.
    """
    own = Window.partitionBy("project_id").orderBy("valid_from")
    entered = (F.row_number().over(own) == 1) | ~F.col("stage_name").eqNullSafe(F.lag("stage_name").over(own))
    stays = history.withColumn("_new", entered.cast("int")).withColumn("_stay", F.sum("_new").over(own))
    last = F.max(F.struct("valid_from", "valid_to", "portfolio_name", "project_name")).alias("_last")
    found = stays.groupBy("project_id", "_stay", "stage_name").agg(
        F.min("valid_from").alias("entered_at"), last, F.count("*").alias("versions"))
    left = F.col("_last.valid_to")
    micros = F.unix_micros(left.cast("timestamp")) - F.unix_micros(F.col("entered_at").cast("timestamp"))
    return found.select("project_id", "entered_at", left.alias("left_at"), "stage_name", "_last.portfolio_name",
                        "_last.project_name", "versions", (micros / F.lit(86_400_000_000.0)).alias("days"))


def merge_history(spark, responses: DataFrame, table: str) -> DataFrame:
    """Merge new records into the stored version table and close superseded versions."""
    from areascope.sources import store
    cols = ["project_id", "modified_on", *RANK[1:], *PROJECT_FIELDS]
    incoming = project_records(responses).select(*cols)
    current = store.read_latest(spark, table)
    both = incoming if current is None else current.select(*cols).unionByName(incoming)
    store.publish(history_versions(both), table)
    return close_versions(store.read_latest(spark, table))


def odata_report_reconcile(upsert: DataFrame, scanned: DataFrame) -> DataFrame:
    """Register projects against report projects, by trimmed (portfolio, project)."""
    register = (upsert.where(F.col("portfolio_name").isNotNull() & F.col("project_name").isNotNull())
                .select(strip_space(F.col("portfolio_name")).alias("portfolio"),
                        strip_space(F.col("project_name")).alias("project_name"), "project_id"))
    reports = (scanned.where(F.col("portfolio").isNotNull() & F.col("project_name").isNotNull())
               .select(strip_space(F.col("portfolio")).alias("portfolio"),
                       strip_space(F.col("project_name")).alias("project_name")).distinct())
    marked = reports.withColumn("_in_reports", F.lit(True))
    reg = (register.join(marked, ["portfolio", "project_name"], "left")
           .select("portfolio", "project_name", "project_id",
                   F.when(F.col("_in_reports"), F.lit("both")).otherwise(F.lit("register_only")).alias("status")))
    only = (reports.join(register.select("portfolio", "project_name"), ["portfolio", "project_name"], "left_anti")
            .select("portfolio", "project_name", F.lit(None).cast("long").alias("project_id"),
                    F.lit("reports_only").alias("status")))
    return reg.unionByName(only)


# ---------------------------------------------------------- reference SQL

RECORDS_CTE = """recs AS (
  SELECT r.response_id, r.entity, r.requested_at, r.context, i - 1 AS position, r.value[i] AS v
  FROM odata_responses r, LATERAL unnest(range(1, len(r.value) + 1)) AS t(i)
  WHERE r.status_code = 200),
prj AS (
  SELECT v.ProjectID AS project_id, v.ProjectCode AS project_code, v.ProjectName AS project_name,
         v.PortfolioName AS portfolio_name, v.StageName AS stage_name, v.Notes AS notes,
         v.ModifiedOn AS modified_on, requested_at, response_id, position, entity, context
  FROM recs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity, project_id
                               ORDER BY modified_on DESC NULLS LAST, requested_at DESC, response_id DESC,
                                        position DESC) AS rk
  FROM prj WHERE project_id IS NOT NULL),
upsert AS (
  SELECT project_id, project_code, project_name, portfolio_name, stage_name, modified_on, response_id
  FROM ranked WHERE entity = 'Project' AND rk = 1),
extended AS (SELECT project_id, notes, modified_on FROM ranked WHERE entity = 'ProjectExtended' AND rk = 1),
joined AS (
  SELECT coalesce(u.project_id, e.project_id) AS project_id, u.project_code, u.project_name, u.portfolio_name,
         u.stage_name, u.modified_on AS modified_on_prj, e.notes, e.modified_on AS modified_on_note
  FROM upsert u FULL OUTER JOIN extended e ON u.project_id = e.project_id)"""

ODATA_PROJECT_FETCH_SQL = f"""WITH {RECORDS_CTE}
SELECT response_id, requested_at, context, project_id, project_code, project_name FROM prj WHERE entity = 'Project'"""

ODATA_PROJECT_UPSERT_SQL = f"WITH {RECORDS_CTE}\nSELECT * FROM upsert"

ODATA_ENTITY_JOIN_SQL = f"WITH {RECORDS_CTE}\nSELECT * FROM joined"

ODATA_PROJECT_BY_CODE_SQL = f"""WITH {RECORDS_CTE}
SELECT * FROM joined WHERE project_code = (SELECT min(project_code) FROM joined)"""

ODATA_PROJECT_HISTORY_SQL = f"""WITH {RECORDS_CTE},
v AS (
  SELECT *, row_number() OVER (PARTITION BY project_id, modified_on
                               ORDER BY requested_at DESC, response_id DESC, position DESC) AS vk
  FROM prj WHERE entity = 'Project' AND project_id IS NOT NULL AND modified_on IS NOT NULL)
SELECT project_id, modified_on AS valid_from,
       lead(modified_on) OVER (PARTITION BY project_id ORDER BY modified_on) AS valid_to,
       lead(modified_on) OVER (PARTITION BY project_id ORDER BY modified_on) IS NULL AS is_current,
       project_code, project_name, portfolio_name, stage_name
FROM v WHERE vk = 1"""


STAGE_DURATIONS_SQL = f"""WITH history AS ({ODATA_PROJECT_HISTORY_SQL}),
marked AS (
  SELECT *, row_number() OVER own = 1 OR stage_name IS DISTINCT FROM lag(stage_name) OVER own AS entered
  FROM history WINDOW own AS (PARTITION BY project_id ORDER BY valid_from)),
stays AS (SELECT *, sum(entered::INT) OVER (PARTITION BY project_id ORDER BY valid_from) AS stay FROM marked)
SELECT project_id, min(valid_from) AS entered_at,
       CASE WHEN bool_or(is_current) THEN NULL ELSE max(valid_to) END AS left_at, any_value(stage_name) AS stage_name,
       last(portfolio_name ORDER BY valid_from) AS portfolio_name, last(project_name ORDER BY valid_from) AS project_name,
       count(*) AS versions,
       (epoch_us(CASE WHEN bool_or(is_current) THEN NULL ELSE max(valid_to) END) - epoch_us(min(valid_from)))
         / 86400000000.0 AS days
FROM stays GROUP BY project_id, stay"""


def _reconcile_sql() -> str:
    from areascope.plans.report import SCANNED_CTE
    trim = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
    return f"""WITH {RECORDS_CTE},
{SCANNED_CTE},
reg AS (SELECT {trim.format('portfolio_name')} AS portfolio, {trim.format('project_name')} AS project_name, project_id
        FROM upsert WHERE portfolio_name IS NOT NULL AND project_name IS NOT NULL),
rep AS (SELECT DISTINCT {trim.format('portfolio')} AS portfolio, {trim.format('project_name')} AS project_name
        FROM scanned WHERE portfolio IS NOT NULL AND project_name IS NOT NULL)
SELECT g.portfolio, g.project_name, g.project_id,
       CASE WHEN EXISTS (SELECT 1 FROM rep p WHERE p.portfolio = g.portfolio AND p.project_name = g.project_name)
            THEN 'both' ELSE 'register_only' END AS status
FROM reg g
UNION ALL
SELECT p.portfolio, p.project_name, CAST(NULL AS BIGINT), 'reports_only' FROM rep p
WHERE NOT EXISTS (SELECT 1 FROM reg g WHERE p.portfolio = g.portfolio AND p.project_name = g.project_name)"""


ODATA_REPORT_RECONCILE_SQL = _reconcile_sql()
