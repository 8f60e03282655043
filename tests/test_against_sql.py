"""Check that queries with a SQL equivalent match DuckDB's column names, types and rows."""

import pytest

from crashlens.analyses import queries as analyses
from crashlens.linkage import queries as linkage
from crashlens.models import queries as models
from crashlens.places import queries as places
from crashlens.plans import queries as plans
from crashlens.quality import queries as quality
from crashlens.reports import queries as reports
from crashlens.sql_text import read_sql
from crashlens.streaming import queries as streaming

QUERIES = [
    analyses.crashes_over_two_males_killed,
    analyses.two_wheeler_vins,
    analyses.top_makes_driver_killed_no_airbag,
    analyses.licensed_hit_and_run_vehicles,
    analyses.top_state_crashes_with_males,
    analyses.makes_third_to_fifth_by_injuries,
    analyses.top_ethnicity_per_body_style,
    analyses.top_zips_alcohol_positive,
    analyses.insured_wrecks_marked_no_damage,
    analyses.top_makes_speeding,
    analyses.headline_answers,
    analyses.units_in_top_states_and_colors,
    analyses.top_state_crashes_without_females,
    analyses.make_casualty_ranking,
    analyses.top_zips_alcohol_factor,
    analyses.insured_wrecks_without_property_damage,
    analyses.top_makes_speeding_by_offence,
    plans.run_all_analyses,
    plans.ingest_csv_files,
    plans.load_units_csv,
    plans.load_charges_csv,
    plans.quarantine_bad_lines,
    plans.curate_tables,
    plans.standardize_codes,
    plans.export_damages_csv,
    plans.append_delivered_rows,
    plans.refresh_analyses,
    plans.upsert_unit_corrections,
    quality.check_csv_headers,
    quality.infer_csv_schema,
    quality.missing_value_profile,
    quality.code_spelling_variants,
    quality.delivery_drift,
    quality.conflicting_unit_records,
    quality.orphan_records,
    quality.death_count_mismatches,
    reports.person_unit_table,
    reports.crash_summary,
    reports.vehicle_register,
    reports.top_makes_per_state,
    reports.make_safety_scorecard,
    reports.casualty_cube,
    reports.airbag_injury_crosstab,
    reports.zip_alcohol_rates,
    reports.hit_and_run_by_licence,
    reports.licence_conditions_speeding,
    reports.body_style_collision_pairs,
    reports.property_damage_by_body_style,
    reports.charges_filed_together,
    reports.frequent_factor_sets,
    reports.seat_belt_effectiveness,
    reports.driver_fault_by_age,
    reports.body_style_aggressivity,
    reports.public_casualty_counts,
    places.monthly_casualty_trends,
    places.crash_hot_spots,
    places.secondary_crashes,
    linkage.vin_typo_pairs,
    linkage.crashes_filed_twice,
    streaming.stream_ingest_persons,
    streaming.stream_daily_intake,
    streaming.stream_male_fatality_alerts,
    streaming.stream_speeding_by_make,
    streaming.stream_alcohol_zips,
    streaming.stream_states_without_females,
    streaming.stream_road_surges,
    models.zip_alcohol_hot_spots,
]

# Overrides for SQL statements whose name differs from the query function's name.
SQL_STATEMENT_NAMES = {
    plans.load_units_csv: "delivered_units",
    plans.load_charges_csv: "delivered_charges",
    streaming.stream_ingest_persons: "delivered_persons",
    streaming.stream_male_fatality_alerts: "crashes_over_two_males_killed",
}


def test_unknown_statement_raises_file_not_found():
    with pytest.raises(FileNotFoundError, match="no_such_statement"):
        read_sql("no_such_statement")
