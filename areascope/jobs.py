"""Runnable jobs: each takes a session and a folder of input tables.

``tables_dir`` holds one Parquet table per input (``report_rows``,
``organisations``, ``ics_locations``, ``boundaries``, the census tables and
``odata_responses``). Each job reads what it needs and returns a DataFrame;
jobs that maintain stored tables write them below the session's shared
folder (``spark.checkpoint.dir``) unless given a location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areascope.plans import areas, exports, organisations, projects, register, report
from areascope.session import load_table, materialize
from areascope.sources import csv_text, geojson, odata, reports, wkb
from areascope.operators import geometry, simplify


def _set_aside(rows: DataFrame, table: str | None, label: str) -> None:
    """Publish rows that a job could not use at ``table``, or in a new folder below the shared one."""
    from areascope.session import scratch_path
    from areascope.sources import store
    store.publish(rows, table or scratch_path(rows.sparkSession, label))


class Inputs:
    """Lazily loaded input tables and the shared intermediate results."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.dir = spark, tables_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.dir, name)
        return self._cache[name]

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def scanned(self):
        return self._memo("scanned", lambda: reports.report_folder_scan(self.table("report_rows")))

    @property
    def combined(self):
        return self._memo("combined", lambda: report.combined_report(self.scanned))

    @property
    def cleaned(self):
        return self._memo("cleaned", lambda: report.clean_report(self.combined))

    @property
    def combined_fixed(self):
        """The combined report, written once for jobs that read it several times."""
        from areascope.session import materialize
        return self._memo("combined_fixed", lambda: materialize(self.combined, "combined-report"))

    @property
    def fixed(self):
        """The cleaned report over the written combined report (a projection of it)."""
        return self._memo("fixed", lambda: report.clean_report(self.combined_fixed))

    @property
    def rows(self):
        """Organisation listings joined with line counts, renamed (no project lists).

        Built over the written combined report, for jobs that also match names.
        """
        return self._memo("rows", lambda: organisations.organisation_counts_joined(
            self.table("organisations"), report.organisation_project_counts(self.combined_fixed)))

    @property
    def points(self):
        """The same rows for jobs that read the report only once (nothing is written)."""
        return self._memo("points", lambda: organisations.organisation_counts_joined(
            self.table("organisations"), self.counts))

    @property
    def name_pairs(self):
        from areascope.operators.joins import measure
        return self._memo("name_pairs", lambda: measure(organisations.name_matches(self.rows, self.fixed)))

    @property
    def counts(self):
        return self._memo("counts", lambda: report.organisation_project_counts(self.combined))

    @property
    def summary(self):
        return self._memo("summary", lambda: organisations.organisation_summary(
            self.table("organisations"), report.organisation_project_counts(self.combined_fixed),
            self.fixed, self.name_pairs))

    @property
    def features(self):
        return self._memo("features", lambda: geojson.geojson_feature_scan(self.table("boundaries")))

    @property
    def lsoa(self):
        return self._memo("lsoa", lambda: areas.lsoa_profile(
            self.features, self.table("lsoa_ethnicity"), self.table("lsoa_age"), self.table("lsoa_imd")))

    @property
    def la(self):
        return self._memo("la", lambda: areas.la_profile(
            self.features, self.table("la_imd"), self.table("la_population"), self.table("la_ethnicity")))

    @property
    def ics(self):
        """Listed regions with their lists; only the regions' own names are matched."""
        def build():
            only = areas.listed_regions(self.features, self.table("ics_locations"))
            summary = organisations.organisation_summary(
                self.table("organisations"), report.organisation_project_counts(self.combined_fixed),
                self.fixed, only=only)
            return areas.ics_summary(self.features, self.table("ics_locations"), summary)
        return self._memo("ics", build)

    @property
    def ics_counts(self):
        """Listed regions with their counts (no project lists needed)."""
        return self._memo("ics_counts", lambda: areas.ics_summary(
            self.features, self.table("ics_locations"), self.points))

    @property
    def layers(self):
        return self._memo("layers", lambda: areas.area_layers(self.la, self.lsoa, self.ics_counts))

    @property
    def project_view(self):
        def build():
            lists = organisations.project_lists(self.rows, self.fixed, pairs=self.name_pairs)
            return projects.project_view(self.rows, self.fixed, lists.select("name", "projects"),
                                         pairs=self.name_pairs)
        return self._memo("project_view", build)

    @property
    def assignment(self):
        return self._memo("assignment", lambda: areas.organisation_area_assignment(self.points, self.features))

    @property
    def responses(self):
        return self.table("odata_responses")


# ------------------------------------------------------------------ reports

def report_folder_scan(spark, tables_dir):
    """Report lines tagged with their portfolio, missing-value tokens nulled."""
    return Inputs(spark, tables_dir).scanned.select(*reports.SCAN_COLUMNS)


def clean_report(spark, tables_dir):
    """Combined report lines with normalised names and stage numbers."""
    return Inputs(spark, tables_dir).cleaned


def organisation_project_counts(spark, tables_dir):
    """Combined-report lines per organisation name as spelled."""
    return Inputs(spark, tables_dir).counts


def report_staleness_check(spark, tables_dir, target_modified: dt.datetime | None = None):
    """Whether the combined report must be rebuilt, given its stored time."""
    return report.report_staleness(Inputs(spark, tables_dir).scanned, target_modified)


def report_folder_staleness(spark, tables_dir, target_modified: dt.datetime | None = None):
    """Whether the combined report must be rebuilt, from the listing of the downloaded files."""
    from areascope.session import load_table
    return report.file_staleness(load_table(spark, tables_dir, "report_files"), target_modified)


def report_load_audit(spark, tables_dir, table: str | None = None):
    """Per report file: lines arrived, repeated, lacking name or stage, kept.

    Refreshes the combined report at ``table`` and writes the audit beside it.
    """
    from areascope.session import scratch_path
    from areascope.sources import store
    table = table or scratch_path(spark, "combined_report")
    report.refresh_combined_report(spark, Inputs(spark, tables_dir).scanned, table,
                                   audit_table=f"{table}_load_audit")
    audit = store.read_latest(spark, f"{table}_load_audit")
    if audit is None:
        inp = Inputs(spark, tables_dir)
        return report.report_load_audit(inp.scanned, inp.combined)
    return audit


def organisation_view(spark, tables_dir):
    """The organisation page's bars, one per named line."""
    return report.organisation_view(Inputs(spark, tables_dir).cleaned)


def single_organisation_view(spark, tables_dir, org_name: str | None = None):
    """The organisation page for one organisation (default: first in the dropdown)."""
    inp = Inputs(spark, tables_dir)
    view = report.organisation_view(inp.cleaned)
    if org_name is None:
        org_name = inp.cleaned.where(F.col("name").isNotNull()).agg(F.min("name")).first()[0]
    return report.single_organisation_view(view, org_name)


def stage_distribution(spark, tables_dir):
    """Lines per portfolio and stage number, with decision outcomes."""
    return report.stage_distribution(Inputs(spark, tables_dir).cleaned)


def selector_lists(spark, tables_dir):
    """The three pages' dropdown lists with sorted positions."""
    return report.selector_lists(Inputs(spark, tables_dir).cleaned)


# ------------------------------------------------------------ organisations

def organisation_summary(spark, tables_dir):
    """Every organisation with coordinates, line count and matched project list."""
    return Inputs(spark, tables_dir).summary


def organisation_project_lists(spark, tables_dir, match: str = "regex"):
    """Per organisation name, its matched lines' projects in report order."""
    inp = Inputs(spark, tables_dir)
    if match == "regex":
        return organisations.project_lists(inp.rows, inp.fixed, match, inp.name_pairs)
    return organisations.project_lists(inp.rows, inp.fixed, match)


def organisation_point_hover(spark, tables_dir):
    return organisations.organisation_point_hover(Inputs(spark, tables_dir).summary)


def organisation_count_legend(spark, tables_dir):
    return organisations.organisation_count_legend(Inputs(spark, tables_dir).points)


def org_name_captures(spark, tables_dir, invalid: str | None = None):
    """Names that take in other names' lines; names that are no valid patterns are published at ``invalid``."""
    inp = Inputs(spark, tables_dir)
    _set_aside(organisations.capture_report(inp.rows), invalid, "invalid-patterns")
    return organisations.org_name_captures(inp.rows, inp.fixed, inp.name_pairs)


def name_capture_components(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return organisations.name_capture_components(inp.rows, inp.fixed, inp.name_pairs)


def unlocated_organisations(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return organisations.unlocated_organisations(inp.table("organisations"), inp.cleaned)


def organisation_location_check(spark, tables_dir):
    return organisations.organisation_location_check(Inputs(spark, tables_dir).table("organisations"))


def org_name_variants(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return organisations.org_name_variants(inp.table("organisations"), inp.scanned)


def organisation_location_suggestions(spark, tables_dir, max_distance: int = 2):
    """Located organisations of nearly the same name, for each reported one without a location."""
    inp = Inputs(spark, tables_dir)
    unlocated = organisations.unlocated_organisations(inp.table("organisations"), inp.cleaned)
    return organisations.location_suggestions(inp.table("organisations"), unlocated, max_distance)


def distinct_organisations_approx(spark, tables_dir, rsd: float = 0.01):
    """Approximate distinct organisation names per portfolio (HyperLogLog++)."""
    cleaned = Inputs(spark, tables_dir).cleaned
    return (cleaned.where(F.col("portfolio").isNotNull() & F.col("name").isNotNull())
            .groupBy("portfolio").agg(F.approx_count_distinct("name", rsd).cast("double").alias("organisations_est")))


# ----------------------------------------------------------------- projects

def project_view(spark, tables_dir, match: str = "contains"):
    inp = Inputs(spark, tables_dir)
    if match == "contains":
        return inp.project_view
    return projects.project_view(inp.rows, inp.fixed, None, match, inp.name_pairs)


def single_project_view(spark, tables_dir, project: str | None = None):
    inp = Inputs(spark, tables_dir)
    if project is None:
        project = inp.fixed.agg(F.min("project_name")).first()[0]
    lists = None
    if projects.searched_in_lists(project):
        lists = organisations.project_lists(inp.rows, inp.fixed, pairs=inp.name_pairs).select("name", "projects")
    return projects.single_project_view(inp.rows, inp.fixed, project, lists)


def portfolio_view(spark, tables_dir, match: str = "prefix"):
    inp = Inputs(spark, tables_dir)
    return projects.portfolio_view(inp.project_view, inp.fixed, match)


def portfolio_projects(spark, tables_dir):
    return projects.portfolio_projects(Inputs(spark, tables_dir).cleaned)


def project_membership(spark, tables_dir):
    return projects.project_membership(Inputs(spark, tables_dir).project_view)


def project_reach(spark, tables_dir):
    return projects.project_reach(Inputs(spark, tables_dir).project_view)


def project_name_overlaps(spark, tables_dir):
    return projects.project_name_overlaps(Inputs(spark, tables_dir).cleaned)


# -------------------------------------------------------------------- areas

def lsoa_profile(spark, tables_dir):
    return Inputs(spark, tables_dir).lsoa


def lsoa_age_shares(spark, tables_dir):
    return areas.age_shares(Inputs(spark, tables_dir).table("lsoa_age"))


def la_profile(spark, tables_dir):
    return Inputs(spark, tables_dir).la


def district_profile_gap_fill(spark, tables_dir):
    """District shares, computed from small areas where the district tables have gaps."""
    inp = Inputs(spark, tables_dir)
    return areas.district_profile_gap_fill(inp.features, *map(inp.table, [
        "la_population", "la_ethnicity", "lsoa_imd", "lsoa_ethnicity", "lsoa_age"]))


def lsoa_coverage_gaps(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return areas.lsoa_coverage_gaps(inp.features, inp.table("lsoa_ethnicity"), inp.table("lsoa_age"),
                                    inp.table("lsoa_imd"))


def la_coverage_gaps(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return areas.la_coverage_gaps(inp.features, inp.table("la_imd"), inp.table("la_population"),
                                  inp.table("la_ethnicity"))


def ics_summary(spark, tables_dir):
    return Inputs(spark, tables_dir).ics


def ics_highlight(spark, tables_dir):
    return areas.ics_highlight(Inputs(spark, tables_dir).ics_counts)


def ics_color_scale(spark, tables_dir):
    return areas.ics_color_scale(Inputs(spark, tables_dir).ics_counts)


def area_layers(spark, tables_dir):
    return Inputs(spark, tables_dir).layers


def area_layer_geometry(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return areas.area_layer_geometry(inp.layers, inp.features)


def area_color_bands(spark, tables_dir):
    return areas.area_color_bands(Inputs(spark, tables_dir).layers)


def area_hover_text(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return areas.area_hover_text(inp.la, inp.lsoa, inp.ics)


def lsoa_metric_quantiles_approx(spark, tables_dir):
    return areas.lsoa_metric_quantiles(Inputs(spark, tables_dir).lsoa)


def organisation_area_assignment(spark, tables_dir):
    return Inputs(spark, tables_dir).assignment


def ics_project_rollup(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return areas.ics_project_rollup(inp.points, inp.features)


def district_projects_vs_deprivation(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return areas.district_projects_vs_deprivation(inp.la, inp.assignment)


def quintile_project_summary(spark, tables_dir):
    return areas.quintile_project_summary(district_projects_vs_deprivation(spark, tables_dir))


# --------------------------------------------------------------- boundaries

def geojson_feature_scan(spark, tables_dir, quarantine: str | None = None):
    """All parsed boundary features; unusable ones are published at ``quarantine`` with the reason."""
    inp = Inputs(spark, tables_dir)
    _set_aside(geojson.boundary_quarantine(inp.table("boundaries")), quarantine, "boundary-quarantine")
    return inp.features


def boundary_quarantine(spark, tables_dir):
    return geojson.boundary_quarantine(Inputs(spark, tables_dir).table("boundaries"))


def geometry_to_wkb(spark, tables_dir):
    return wkb.geometry_to_wkb(Inputs(spark, tables_dir).features)


def boundary_simplification(spark, tables_dir, keep: dict[str, float] = simplify.KEEP):
    """Boundary polygons with a share of their vertices, for maps that load quickly."""
    return simplify.boundary_simplification(Inputs(spark, tables_dir).features, keep)


def boundary_geometry_stats(spark, tables_dir):
    return geometry.geometry_stats(Inputs(spark, tables_dir).features)


# ------------------------------------------------------------------ register

def odata_project_fetch(spark, tables_dir, quarantine: str | None = None):
    """All records of valid Project responses; the other responses are published at ``quarantine``."""
    responses = Inputs(spark, tables_dir).responses
    _set_aside(odata.quarantined_responses(responses, "Project"), quarantine, "response-quarantine")
    return odata.odata_project_fetch(responses)


def odata_project_upsert(spark, tables_dir, table: str | None = None):
    """Merge all stored responses into the maintained latest-state project table."""
    from areascope.session import scratch_path
    table = table or scratch_path(spark, "register")
    return register.upsert_register(spark, Inputs(spark, tables_dir).responses, f"{table}/projects",
                                    f"{table}/quarantine")


def odata_entity_join(spark, tables_dir):
    return register.odata_entity_join(Inputs(spark, tables_dir).responses)


def odata_project_by_code(spark, tables_dir, code: str | None = None):
    joined = register.odata_entity_join(Inputs(spark, tables_dir).responses)
    if code is None:
        code = joined.where(F.col("project_code").isNotNull()).agg(F.min("project_code")).first()[0]
    return register.odata_project_by_code(joined, code)


def odata_project_history(spark, tables_dir, table: str | None = None):
    """Merge all stored responses into the maintained version history."""
    from areascope.session import scratch_path
    table = table or scratch_path(spark, "register-history")
    return register.merge_history(spark, Inputs(spark, tables_dir).responses, table)


def odata_stage_durations(spark, tables_dir):
    """How long each project of the register stayed at each stage."""
    return register.stage_durations(register.odata_project_history(Inputs(spark, tables_dir).responses))


def odata_report_reconcile(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return register.odata_report_reconcile(register.odata_project_upsert(inp.responses), inp.scanned)


# ------------------------------------------------------- refresh and stores

def combined_report_refresh(spark, tables_dir, table: str | None = None,
                            target_modified: dt.datetime | None = None):
    """Rebuild the stored combined report when a report file is newer than it."""
    from areascope.session import scratch_path
    table = table or scratch_path(spark, "combined_report")
    scanned = Inputs(spark, tables_dir).scanned
    return report.refresh_combined_report(spark, scanned, table, target_modified,
                                          audit_table=f"{table}_load_audit")


def boundary_staleness_check(spark, tables_dir, stored: dict | None = None):
    """Per boundary file, whether its stored converted copy must be redone."""
    from areascope.plans import boundaries
    return boundaries.boundary_staleness(Inputs(spark, tables_dir).table("boundaries"),
                                         boundaries.stored_times_frame(spark, stored))


def boundary_cache_refresh(spark, tables_dir, cache: str | None = None, stored: dict | None = None):
    """Convert stale boundary files into the binary boundary store."""
    from areascope.plans import boundaries
    from areascope.session import scratch_path
    cache = cache or scratch_path(spark, "boundary_cache")
    return boundaries.refresh_boundary_cache(spark, Inputs(spark, tables_dir).table("boundaries"), cache, stored)


def stored_boundary_scan(spark, tables_dir, cache: str | None = None):
    """Decode the binary boundary store (refreshed from the boundaries first)."""
    from areascope.plans import boundaries
    from areascope.session import scratch_path
    cache = cache or scratch_path(spark, "boundary_cache")
    boundaries.refresh_boundary_cache(spark, Inputs(spark, tables_dir).table("boundaries"), cache)
    return boundaries.stored_boundary_scan(spark, cache)


def geojson_layer_export(spark, tables_dir, output: str | None = None):
    """Write every layer value with its polygon as GeoJSON text, one file per layer."""
    from areascope.plans import boundaries
    from areascope.session import scratch_path
    output = output or scratch_path(spark, "layers")
    inp = Inputs(spark, tables_dir)
    feats = boundaries.layer_features_json(areas.area_layer_geometry(inp.layers, inp.features))
    return boundaries.export_layers(feats, output)


def dashboard_generate(spark, tables_dir, output: str | None = None,
                       report_modified: dt.datetime | None = None, boundary_stored: dict | None = None):
    """The whole refresh run; returns (table_name, row_count) per page table."""
    from areascope.plans import dashboard
    from areascope.session import scratch_path
    output = output or scratch_path(spark, "dashboard")
    return dashboard.generate(spark, tables_dir, output, report_modified, boundary_stored)


# --------------------------------------------------------- monthly downloads

def report_export_import(spark, tables_dir, quarantine: str | None = None):
    """Report lines of the downloaded exports; broken files and records are published at ``quarantine``."""
    records = materialize(exports.report_records(load_table(spark, tables_dir, "report_files")), "export-records")
    _set_aside(csv_text.broken_records(records), quarantine, "export-quarantine")
    return exports.report_export_import(records)


def organisation_list_import(spark, tables_dir, quarantine: str | None = None):
    """Organisations of the downloaded member lists; broken files and records are published at ``quarantine``."""
    records = materialize(exports.member_records(load_table(spark, tables_dir, "member_files")), "member-records")
    _set_aside(csv_text.broken_records(records), quarantine, "member-quarantine")
    return exports.organisation_list_import(records)


def report_month_changes(spark, tables_dir):
    """Projects that are new at an organisation, gone, advanced or fallen back since the export before."""
    records = materialize(exports.report_records(load_table(spark, tables_dir, "report_files")), "export-records")
    return exports.report_month_changes(records)


def monthly_update_run(spark, tables_dir, table: str | None = None, target_modified: dt.datetime | None = None):
    """Rebuild the combined report from the latest exports, with the list of organisations to locate."""
    from areascope.session import scratch_path
    return exports.monthly_update(spark, load_table(spark, tables_dir, "report_files"), load_table(spark, tables_dir, "member_files"),
                                  table or scratch_path(spark, "monthly-update"), target_modified)


# ----------------------------------------------------------------- streams

def _stream_source(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def report_stream_ingest(spark, tables_dir, workdir: str | None = None, files_per_batch: int | None = None):
    """Stream report lines into the combined report table; return that table."""
    from areascope.session import scratch_path
    from areascope.streaming import reports as sr
    workdir = workdir or scratch_path(spark, "report_stream")
    return sr.ingest_reports(spark, _stream_source(tables_dir, "report_rows"), f"{workdir}/combined",
                             f"{workdir}/checkpoint", files_per_batch)


def organisation_counts_stream(spark, tables_dir, workdir: str | None = None, files_per_batch: int | None = None):
    """Stream report lines into per-organisation line counts; return the counts."""
    from areascope.session import scratch_path
    from areascope.streaming import reports as sr
    workdir = workdir or scratch_path(spark, "count_stream")
    return sr.count_organisations(spark, _stream_source(tables_dir, "report_rows"), f"{workdir}/counts",
                                  f"{workdir}/checkpoint", files_per_batch)


def odata_stream_upsert(spark, tables_dir, workdir: str | None = None, files_per_batch: int | None = None):
    """Stream register responses into the latest-state project table."""
    from areascope.session import scratch_path
    from areascope.streaming import register as sreg
    workdir = workdir or scratch_path(spark, "register_stream")
    return sreg.upsert_projects(spark, _stream_source(tables_dir, "odata_responses"), f"{workdir}/projects",
                                f"{workdir}/quarantine", f"{workdir}/checkpoint", files_per_batch)
