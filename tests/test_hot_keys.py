"""Skew tests: no single task reads all rows of a hot key (a crash, a unit or a duplicated row)."""

import io
import re
import time
import uuid

import pytest
from pyspark.sql import functions as F

from crashlens.analyses import queries as analyses
from crashlens.linkage import queries as linkage
from crashlens.quality import queries as quality
from crashlens.reports import queries as reports
from crashlens.sources.schemas import CRASH_TABLES
from crashlens.sources.tables import CrashTables, read_table, table_path
from crashlens.streaming import monitors
from crashlens.streaming import queries as streaming
from crashlens.streaming.runtime import StreamStore, read_stream
from tests.support import charge, make_damage, make_dataframe, make_person, make_unit

GROUP_ROWS = 40_000

# Synthetic records that pass the filters of most jobs.
HOT_KEY_RECORDS = {
    "primary_person": make_person(
        1,
        prsn_type_id="DRIVER",
        prsn_injry_sev_id="KILLED",
        prsn_gndr_id="MALE",
        prsn_airbag_id="NOT DEPLOYED",
        prsn_alc_rslt_id="Positive",
        death_cnt=1,
        drvr_lic_type_id="DRIVER LICENSE",
        drvr_zip="07051",
    ),
    "units": make_unit(
        1,
        vin="TESTVIN0123456789",
        veh_lic_state_id="QA",
        veh_color_id="RED",
        veh_make_id="ALPHA",
        veh_body_styl_id="PASSENGER CAR, 4-DOOR",
    ),
    "charges": charge(1, "SPEEDING"),
    "damages": make_damage(1, "GATE"),
    "endorsements": make_unit(1, drvr_lic_endors_id="NONE"),
    "restrictions": make_unit(1, drvr_lic_restric_id="NONE"),
}


@pytest.fixture(scope="module")
def hot_dir(spark, sample_dir, tmp_path_factory):
    """Write the sample plus many duplicates in crash 1, units in crash 2 and charges in crash 3."""
    data_dir = str(tmp_path_factory.mktemp("hot"))
    row_numbers = F.explode(F.sequence(F.lit(1), F.lit(GROUP_ROWS)))
    for name in CRASH_TABLES:
        sample_df = read_table(spark, sample_dir, name)
        duplicates_df = make_dataframe(spark, name, [HOT_KEY_RECORDS[name]]).withColumn(
            "number", row_numbers
        )
        hot_crash_df = duplicates_df.withColumns(
            {"crash_id": F.lit(2), "unit_nbr": F.col("number")}
        )
        skewed_df = duplicates_df.select(*sample_df.columns).union(
            hot_crash_df.select(*sample_df.columns)
        )
        if name == "charges":
            citation_nbr = F.col("number").cast("string")
            citations_df = duplicates_df.withColumns(
                {"crash_id": F.lit(3), "citation_nbr": citation_nbr}
            )
            skewed_df = skewed_df.union(citations_df.select(*sample_df.columns))
        sample_df.union(skewed_df).write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.fixture
def largest_task(spark, event_log_dir, as_if_large, configure):
    """Return a job runner that reports the max shuffle records read per task in the event log."""
    configure({"spark.sql.shuffle.partitions": "16"})

    def measure_max_shuffle_read(job, data_dir):
        with next(event_log_dir.glob("local-*")).open("rb") as event_log:
            event_log.seek(0, io.SEEK_END)
            read_new_events(spark, event_log)
            job(spark, data_dir).write.format("noop").mode("overwrite").save()
            records_read = re.findall(
                rb'"Total Records Read":(\d+)', read_new_events(spark, event_log)
            )
        return max(map(int, records_read))

    return measure_max_shuffle_read


def read_new_events(spark, event_log):
    """Return unread events. Logging is asynchronous, so run a marker job and wait for its entry."""
    marker = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(marker)
    spark.range(1).collect()
    spark.sparkContext.setJobDescription(None)
    events, deadline = b"", time.monotonic() + 60
    while marker.encode() not in events:
        assert time.monotonic() < deadline
        time.sleep(0.05)
        events += event_log.read()
    return events


def test_plain_join_shuffles_hot_key_to_one_task(largest_task, hot_dir):
    def run_plain_join(spark, data_dir):
        units_df, damages_df = (
            read_table(spark, data_dir, name) for name in ("units", "damages")
        )
        return units_df.join(damages_df.distinct(), "crash_id", "left_semi")

    assert largest_task(run_plain_join, hot_dir) >= GROUP_ROWS


@pytest.mark.parametrize(
    "job",
    [
        analyses.top_makes_driver_killed_no_airbag,
        analyses.top_state_crashes_with_males,
        analyses.top_ethnicity_per_body_style,
        analyses.top_zips_alcohol_positive,
        analyses.top_makes_speeding,
        analyses.top_makes_speeding_by_offence,
        quality.conflicting_unit_records,
        quality.orphan_records,
        reports.person_unit_table,
        reports.crash_summary,
        reports.body_style_collision_pairs,
        reports.body_style_aggressivity,
        linkage.crashes_filed_twice,
        streaming.stream_male_fatality_alerts,
        streaming.stream_speeding_by_make,
    ],
    ids=lambda job: job.__name__,
)
def test_each_task_reads_under_half_of_hot_key_rows(largest_task, hot_dir, job):
    assert 0 < largest_task(job, hot_dir) < GROUP_ROWS / 2


def test_unit_key_skewed_after_stream_start_is_split_across_tasks(
    largest_task, hot_dir, sample_dir, tmp_path
):
    def run_streaming_job(spark, data_dir):
        with monitors.vehicle_make_lookup(
            CrashTables.read(spark, sample_dir)
        ) as join_makes:
            deltas_df = monitors.compute_speeding_deltas(
                read_stream(spark, data_dir, "charges"), join_makes
            )
            return (
                StreamStore(str(tmp_path))
                .add(deltas_df, "totals", ["veh_make_id"])
                .final_rows()
            )

    assert 0 < largest_task(run_streaming_job, hot_dir) < GROUP_ROWS / 2
