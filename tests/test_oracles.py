"""Each job against a brute-force SQL statement of the same result (DuckDB)."""

import os

import pytest

from areascope import jobs
from areascope.operators import geometry
from areascope.plans import areas, organisations, projects, register, report
from areascope.sources import geojson
from oracle import duck, mismatch

CASES = {
    "report_folder_scan": report.REPORT_FOLDER_SCAN_SQL,
    "clean_report": report.CLEAN_REPORT_SQL,
    "organisation_project_counts": report.ORGANISATION_PROJECT_COUNTS_SQL,
    "report_staleness_check": report.REPORT_STALENESS_CHECK_SQL,
    "report_load_audit": report.REPORT_LOAD_AUDIT_SQL,
    "organisation_view": report.ORGANISATION_VIEW_SQL,
    "single_organisation_view": report.SINGLE_ORGANISATION_VIEW_SQL,
    "stage_distribution": report.STAGE_DISTRIBUTION_SQL,
    "selector_lists": report.SELECTOR_LISTS_SQL,
    "combined_report_refresh": report.COMBINED_REPORT_SQL,
    "organisation_summary": organisations.ORGANISATION_SUMMARY_SQL,
    "organisation_project_lists": organisations.ORGANISATION_PROJECT_LISTS_SQL,
    "organisation_point_hover": organisations.ORGANISATION_POINT_HOVER_SQL,
    "organisation_count_legend": organisations.ORGANISATION_COUNT_LEGEND_SQL,
    "org_name_captures": organisations.ORG_NAME_CAPTURES_SQL,
    "report_folder_staleness": report.FILE_STALENESS_SQL,
    "odata_stage_durations": register.STAGE_DURATIONS_SQL,
    "name_capture_components": organisations.NAME_CAPTURE_COMPONENTS_SQL,
    "unlocated_organisations": organisations.UNLOCATED_ORGANISATIONS_SQL,
    "organisation_location_check": organisations.ORGANISATION_LOCATION_CHECK_SQL,
    "project_view": projects.PROJECT_VIEW_SQL,
    "single_project_view": projects.SINGLE_PROJECT_VIEW_SQL,
    "portfolio_view": projects.PORTFOLIO_VIEW_SQL,
    "portfolio_projects": projects.PORTFOLIO_PROJECTS_SQL,
    "project_membership": projects.PROJECT_MEMBERSHIP_SQL,
    "project_reach": projects.PROJECT_REACH_SQL,
    "project_name_overlaps": projects.PROJECT_NAME_OVERLAPS_SQL,
    "geojson_feature_scan": geojson.GEOJSON_FEATURE_SCAN_SQL,
    "boundary_quarantine": geojson.BOUNDARY_QUARANTINE_SQL,
    "boundary_geometry_stats": geometry.BOUNDARY_GEOMETRY_STATS_SQL,
    "lsoa_age_shares": areas.LSOA_AGE_SHARES_SQL,
    "lsoa_profile": areas.LSOA_PROFILE_SQL,
    "la_profile": areas.LA_PROFILE_SQL,
    "lsoa_coverage_gaps": areas.LSOA_COVERAGE_GAPS_SQL,
    "district_profile_gap_fill": areas.DISTRICT_PROFILE_GAP_FILL_SQL,
    "la_coverage_gaps": areas.LA_COVERAGE_GAPS_SQL,
    "ics_summary": areas.ICS_SUMMARY_SQL,
    "ics_highlight": areas.ICS_HIGHLIGHT_SQL,
    "ics_color_scale": areas.ICS_COLOR_SCALE_SQL,
    "area_layers": areas.AREA_LAYERS_SQL,
    "area_color_bands": areas.AREA_COLOR_BANDS_SQL,
    "area_layer_geometry": areas.AREA_LAYER_GEOMETRY_SQL,
    "organisation_area_assignment": areas.ORGANISATION_AREA_ASSIGNMENT_SQL,
    "ics_project_rollup": areas.ICS_PROJECT_ROLLUP_SQL,
    "district_projects_vs_deprivation": areas.DISTRICT_PROJECTS_VS_DEPRIVATION_SQL,
    "quintile_project_summary": areas.QUINTILE_PROJECT_SUMMARY_SQL,
    "odata_project_fetch": register.ODATA_PROJECT_FETCH_SQL,
    "odata_project_upsert": register.ODATA_PROJECT_UPSERT_SQL,
    "odata_entity_join": register.ODATA_ENTITY_JOIN_SQL,
    "odata_project_history": register.ODATA_PROJECT_HISTORY_SQL,
    "odata_report_reconcile": register.ODATA_REPORT_RECONCILE_SQL,
}

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, tables, name):
    folder = os.path.join(data_dir, tables)
    problem = mismatch(getattr(jobs, name)(spark, folder), duck(folder), CASES[name])
    assert problem is None, problem
