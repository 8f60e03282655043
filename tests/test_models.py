"""Test the models on holdout data and on degenerate training data."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel

from crashlens.analyses.queries import two_wheeler_vins
from crashlens.models import (
    body_styles,
    charge_categories,
    death_odds,
    enforcement,
    injury_risk,
    property_kinds,
    queries,
    zip_profiles,
)
from crashlens.models.holdout import is_held_out
from crashlens.sources.tables import CrashTables, create_local_dataframe
from crashlens.sql_text import read_sql
from tests.support import (
    to_multiset,
    charge,
    make_damage,
    make_person,
    run_sql,
    fetch_sql_rows,
    make_crash_tables,
    collect_tuples,
    make_unit,
)


def holdout_fraction(df, key):
    assert df.groupby(key).held_out.nunique().max() == 1
    return df.groupby(key).held_out.first().mean()


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize(
    "query",
    [
        queries.serious_injury_model,
        queries.driver_death_odds,
        queries.classify_charges,
        queries.enforcement_gaps,
        queries.impute_body_style,
        queries.zip_risk_clusters,
        queries.damaged_property_topics,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_injury_model_generalizes_to_holdout_and_reloads(spark, sample_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    scored = queries.serious_injury_model(spark, sample_dir, model_dir).toArrow()
    expected = run_sql(sample_dir, read_sql("injury_outcomes"))
    assert to_multiset(scored.select(expected.column_names)) == to_multiset(expected)

    persons = scored.to_pandas()
    holdout = persons[persons.held_out]
    assert 0.1 <= holdout_fraction(persons, "crash_id") <= 0.35
    assert persons.risk.between(0, 1).all()
    assert roc_auc(holdout.serious, holdout.risk) >= 0.8
    assert holdout.risk.mean() == pytest.approx(holdout.serious.mean(), abs=0.02)

    loaded_model = LogisticRegressionModel.load(model_dir)
    rescored_df = injury_risk.score(
        loaded_model, injury_risk.build_examples(CrashTables.read(spark, sample_dir))
    )
    assert to_multiset(
        rescored_df.where("serious IS NOT NULL").toArrow()
    ) == to_multiset(scored)


def test_injury_model_quality_holds_at_500x_scale(spark, sample_dir):
    persons_df = (
        injury_risk.build_examples(CrashTables.read(spark, sample_dir))
        .dropna()
        .checkpoint()
    )
    model = injury_risk.train(
        persons_df.selectExpr("*", "explode(sequence(1, 500)) AS copy")
    )
    holdout = (
        injury_risk.score(model, persons_df.where("held_out")).toArrow().to_pandas()
    )
    assert roc_auc(holdout.serious, holdout.risk) >= 0.8
    assert holdout.risk.mean() == pytest.approx(holdout.serious.mean(), abs=0.02)


def test_injury_model_excludes_holdout_from_training(spark):
    rows = [(0, False, False)] * 50 + [(0, True, True)] * 50
    persons_df = create_local_dataframe(
        spark, rows, "circumstances int, serious boolean, held_out boolean"
    )
    scored_df = injury_risk.score(injury_risk.train(persons_df), persons_df)
    assert all(0 < row.risk < 0.02 for row in scored_df.collect())


def test_new_injury_model_scores_in_session_with_saved_analysis_results(
    spark, messy_dir
):
    two_wheeler_vins(spark, messy_dir)
    risks = [
        row.risk for row in queries.serious_injury_model(spark, messy_dir).collect()
    ]
    assert risks and all(0 < risk < 1 for risk in risks)


def test_injury_features_have_no_target_leakage(spark):
    features = str(injury_risk.person_features() | injury_risk.unit_features())
    assert "prsn_rest_id" in features
    assert not any(
        name in features for name in ("prsn_injry_sev_id", "tot_injry_cnt", "death_cnt")
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_death_odds_minimize_regularized_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    examples = run_sql(data_dir, read_sql("death_examples")).to_pandas()
    names, ratios, counts = zip(
        *collect_tuples(queries.driver_death_odds(spark, data_dir))
    )
    features = examples[list(names)].to_numpy(float)
    coefficients = np.log(ratios)
    errors = 1 / (1 + np.exp(-features @ coefficients)) - examples.died.to_numpy(float)
    gradient = features.T @ errors + coefficients * [
        name != "intercept" for name in names
    ]
    assert np.abs(gradient).max() < 1e-6
    assert len(names) == 7 and list(counts) == features.sum(axis=0).tolist()


def test_death_odds_require_both_classes_and_stay_finite_under_perfect_separation(
    spark,
):
    fatalities = [
        make_person(n, prsn_type_id="DRIVER", prsn_rest_id="NONE", death_cnt=1)
        for n in range(500)
    ]
    assert death_odds.compute_odds_ratios(
        make_crash_tables(spark, primary_person=fatalities)
    ).isEmpty()
    survivors = [
        make_person(n, 2, prsn_type_id="DRIVER", death_cnt=0) for n in range(500)
    ]
    rows = collect_tuples(
        death_odds.compute_odds_ratios(
            make_crash_tables(spark, primary_person=fatalities + survivors)
        )
    )
    ratios = {term: ratio for term, ratio, _ in rows}
    assert 1_000 < ratios["unbelted"] < math.inf and ratios["male"] == 1


def test_charge_classifier_generalizes_to_holdout_and_reloads(
    spark, sample_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    classified = queries.classify_charges(spark, sample_dir, model_dir).toArrow()
    expected = run_sql(sample_dir, read_sql("clerk_categories"))
    assert to_multiset(classified.select(expected.column_names)) == to_multiset(
        expected
    )

    texts = classified.to_pandas()
    labeled = texts.dropna(subset="clerk_category")
    holdout = texts[texts.held_out]
    assert (
        0.1 <= labeled.held_out.mean() <= 0.35 and holdout.clerk_category.notna().all()
    )
    assert (holdout.predicted_category == holdout.clerk_category).mean() >= 0.9
    assert set(texts.predicted_category) <= set(labeled.clerk_category)

    unseen_df = create_local_dataframe(
        spark, [("too fsat for bend",), ("",), (None,)], "charge string"
    )
    predictions = dict(
        collect_tuples(
            charge_categories.classify(PipelineModel.load(model_dir), unseen_df)
        )
    )
    assert (
        predictions["too fsat for bend"] == "SPEED" and None not in predictions.values()
    )


@pytest.mark.parametrize("category", [None, "LANE"])
def test_charge_classifier_predicts_constant_with_at_most_one_category(spark, category):
    charges = [charge(n, f"DRIFTED {n}", charge_cat_id=category) for n in range(9)]
    charges.append(charge(9, ""))
    texts_df = charge_categories.build_labeled_texts(
        make_crash_tables(spark, charges=charges)
    )
    classified_df = charge_categories.classify(
        charge_categories.train(texts_df), texts_df
    )
    assert [row.predicted_category for row in classified_df.collect()] == [
        category
    ] * 10


def test_single_labeled_text_is_not_held_out(spark):
    candidates_df = spark.range(50).selectExpr("concat('DRIFTED ', id) AS charge")
    text = candidates_df.where(is_held_out("charge")).first().charge
    tables = make_crash_tables(spark, charges=[charge(1, text, charge_cat_id="LANE")])
    assert collect_tuples(charge_categories.build_labeled_texts(tables)) == [
        (text, "LANE", 1, False)
    ]


def test_charging_gaps_match_reference_implementation(spark, messy_dir):
    def fetch_unit_keys(table, condition):
        keys = fetch_sql_rows(
            messy_dir, f"SELECT crash_id, unit_nbr FROM {table} WHERE {condition}"
        )
        return {key for key in keys if None not in key}

    driver_filter = "prsn_type_id LIKE '%DRIVER%'"
    valid_licence_types = "'DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'"
    units_by_violation = {
        "ALCOHOL": fetch_unit_keys(
            "primary_person", f"{driver_filter} AND prsn_alc_rslt_id = 'Positive'"
        ),
        "LICENCE": fetch_unit_keys(
            "primary_person",
            f"{driver_filter} AND upper(trim(drvr_lic_type_id)) NOT IN ('', 'NA', 'UNKNOWN', {valid_licence_types})",
        ),
        "SPEED": fetch_unit_keys(
            "units",
            "contrib_factr_1_id LIKE '%SPEED%' OR contrib_factr_2_id LIKE '%SPEED%'",
        ),
        "COVER": fetch_unit_keys(
            "units",
            "fin_resp_type_id = 'NA' AND veh_body_styl_id NOT IN ('NA', 'UNKNOWN')",
        ),
        "FLIGHT": fetch_unit_keys("units", "veh_hnr_fl = 'Y'"),
    }
    categories = {
        "SPEEDING": "SPEED",
        "SPEEDNG": "SPEED",
        "NO COVER": "COVER",
        "§12": "ALCOHOL",
    }
    charged_units = defaultdict(set)
    for *key, text in fetch_sql_rows(
        messy_dir, "SELECT crash_id, unit_nbr, charge FROM charges"
    ):
        charged_units[categories.get(text)].add(tuple(key))
    expected = []
    for violation, units in units_by_violation.items():
        charged_count = len(units & charged_units[violation])
        uncharged_count = len(units.difference(*charged_units.values()))
        expected.append(
            (
                violation,
                len(units),
                charged_count,
                uncharged_count,
                charged_count / len(units),
            )
        )

    categories_df = create_local_dataframe(
        spark, categories.items(), "charge string, category string"
    )
    gaps_df = enforcement.compute_charging_gaps(
        CrashTables.read(spark, messy_dir), categories_df
    )
    assert to_multiset(gaps_df) == to_multiset(expected)


def test_licence_check_ignores_case_and_surrounding_whitespace(spark):
    licence_types = ["driver license", "DRIVER LICENSE ", " na", "UNLICENSED"]
    drivers = [
        make_person(n, prsn_type_id="DRIVER", drvr_lic_type_id=t)
        for n, t in enumerate(licence_types)
    ]
    empty_categories_df = create_local_dataframe(
        spark, [], "charge string, category string"
    )
    gaps_df = enforcement.compute_charging_gaps(
        make_crash_tables(spark, primary_person=drivers), empty_categories_df
    )
    assert collect_tuples(gaps_df) == [("LICENCE", 1, 0, 1, 0.0)]


def test_clerk_category_takes_precedence_over_prediction(spark):
    labels = {f"SPEEDING {number}": "SPEED" for number in range(20)} | {
        "SPEEDING 99": "FLIGHT"
    }
    charges = [
        charge(1, text, charge_cat_id=category) for text, category in labels.items()
    ]
    tables = make_crash_tables(spark, charges=[*charges, charge(2, "SPEEDNG")])
    assert dict(
        collect_tuples(charge_categories.resolve_categories(tables))
    ) == labels | {"SPEEDNG": "SPEED"}


def test_every_violation_has_charged_and_uncharged_units(spark, sample_dir):
    gaps = queries.enforcement_gaps(spark, sample_dir).collect()
    assert len(gaps) == 5
    assert all(
        0 < gap.charged_units <= gap.unit_count - gap.uncharged_units for gap in gaps
    )
    assert all(gap.uncharged_units > 0 for gap in gaps)


def test_body_style_imputation_beats_majority_baseline_on_holdout(spark, sample_dir):
    units = queries.impute_body_style(spark, sample_dir).toArrow().to_pandas()
    labeled = units[~units.veh_body_styl_id.fillna("").isin(["", "NA", "UNKNOWN"])]
    holdout = labeled[labeled.held_out]
    baseline = holdout.veh_body_styl_id.value_counts(normalize=True).max()
    assert 0.1 <= holdout_fraction(units, "crash_id") <= 0.35
    assert (
        holdout.predicted_style == holdout.veh_body_styl_id
    ).mean() >= baseline + 0.35
    assert set(units.predicted_style) <= set(
        labeled[~labeled.held_out].veh_body_styl_id
    )


def test_body_style_is_predicted_for_every_distinct_unit_row(spark, messy_dir):
    rows = collect_tuples(queries.impute_body_style(spark, messy_dir))
    expected_sql = """SELECT crash_id, unit_nbr, vin, veh_body_styl_id
        FROM (SELECT DISTINCT * FROM units)"""
    assert to_multiset([row[:4] for row in rows]) == to_multiset(
        fetch_sql_rows(messy_dir, expected_sql)
    )
    assert not {row[5] for row in rows} & {None, "", "NA", "UNKNOWN"}


def test_body_style_lookup_falls_back_to_coarser_groups_and_ignores_holdout(spark):
    rows = [
        *[("A", "ONE", "VAN", False)] * 3,
        *[("B", "TWO", "BUS", False)] * 4,
        *[("A", "NEW", "TRAM", True)] * 9,
        ("Z", "ONE", None, False),
        (None, None, "NA", False),
    ]
    units_df = create_local_dataframe(
        spark,
        rows,
        "veh_make_id string, veh_mod_id string, veh_body_styl_id string, held_out boolean",
    ).selectExpr(
        "*", "struct(veh_make_id, veh_mod_id, 2020 AS veh_mod_year) AS vehicle"
    )
    styles = {
        vehicle[:2]: style
        for vehicle, style in collect_tuples(body_styles.build_style_lookup(units_df))
    }
    assert styles == {
        ("A", "ONE"): "VAN",
        ("B", "TWO"): "BUS",
        ("A", "NEW"): "VAN",
        ("Z", "ONE"): "VAN",
        (None, None): "BUS",
    }


def test_predicted_style_is_null_without_labeled_rows(spark):
    tables = make_crash_tables(spark, units=[make_unit(1, veh_body_styl_id="NA")])
    predictions = body_styles.with_predicted_style(tables).collect()
    assert [row.predicted_style for row in predictions] == [None]


def test_zip_profiles_form_four_compact_clusters(spark, sample_dir):
    actual = queries.zip_risk_clusters(spark, sample_dir).toArrow()
    assert to_multiset(actual.drop_columns("cluster_nbr")) == to_multiset(
        run_sql(sample_dir, read_sql("zip_rates"))
    )
    zips = actual.to_pandas()
    points = zips[list(zip_profiles.RATE_COLUMNS)]
    centroids = points.groupby(zips.cluster_nbr).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == zips.cluster_nbr).mean() >= 0.97
    inertia = squared_distances[np.arange(len(zips)), zips.cluster_nbr].sum()
    assert inertia <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()


def test_zips_with_equal_rates_share_a_cluster(spark):
    driver_counts = {"07051": 20, "07052": 25, "07053": 19, "7054": 30, "07055\n": 30}
    drivers = [
        make_person(crash_id, prsn_type_id="DRIVER", drvr_zip=zip_code)
        for zip_code, count in driver_counts.items()
        for crash_id in range(count)
    ]
    rates_df = zip_profiles.rates_by_zip(
        make_crash_tables(spark, primary_person=drivers)
    )
    profiles_df = zip_profiles.with_profile(rates_df).select("drvr_zip", "cluster_nbr")
    assert to_multiset(profiles_df) == to_multiset([("07051", 0), ("07052", 0)])


def test_property_categorization_handles_extra_words_and_typos(spark):
    # Synthetic entries, some with deliberate typos.
    typos = {"WIRE FENCE": "WIRE FENSE", "CAFÉ AWNING": "CAFÉ AWNIG", "GATE": "Gate."}
    expected = {
        "NONE": "(no property)",
        "NO DAMAGES SEEN": "(no property)",
        "ZEBRA": "(other)",
    }
    for name, typo in typos.items():
        variants = [
            name,
            typo,
            f"{name} BENT",
            f"3 X {name} AT MILL ROAD",
            f"{name} - NO DAMAGE",
        ]
        expected |= dict.fromkeys(
            [*variants, f"{'SEE NOTES ' * 999}{name}"], name.lower()
        )
    texts = [
        *expected,
        *[*typos, "NONE"] * 9,
        *[f"{name} BENT" for name in typos] * 3,
        None,
    ]
    tables = make_crash_tables(
        spark,
        damages=[make_damage(crash_id, text) for crash_id, text in enumerate(texts)],
    )
    entries = property_kinds.categorize_damage_entries(tables).collect()
    assert len(entries) == len(texts)
    assert {row.damaged_property: row.topic for row in entries} == expected | {
        None: "(no property)"
    }


def test_discovers_categories_that_are_long_rare_or_only_substrings(spark):
    long_name = (
        "REINFORCED CONCRETE MOTORWAY CENTRAL RESERVATION SAFETY BARRIER SECTION"
    )
    roads = ["".join(letters) for letters in product("BDFGKLMPST", "AEIOU", "BDFGKLMP")]
    texts = (
        [long_name] * 5000
        + [f"FIRE HYDRANT AT {road} ROAD" for road in roads]
        + ["GATE"] * 2
    )
    tables = make_crash_tables(
        spark,
        damages=[make_damage(crash_id, text) for crash_id, text in enumerate(texts)],
    )
    topics_df = property_kinds.categorize_damage_entries(tables).select(
        "topic_nbr", "topic"
    )
    assert to_multiset(topics_df) == {
        (1, long_name.lower()): 5000,
        (2, "fire hydrant"): 400,
        (3, "gate"): 2,
    }


def test_recurring_no_damage_typo_is_not_a_property_category(spark):
    # Synthetic entries, with a deliberate typo.
    texts = ["NO DAMAGE"] * 9 + ["NO DAAGE"] * 3 + ["GATE"] * 2 + [""] * 20
    tables = make_crash_tables(
        spark,
        damages=[make_damage(crash_id, text) for crash_id, text in enumerate(texts)],
    )
    topics_df = property_kinds.categorize_damage_entries(tables).select(
        "topic_nbr", "topic"
    )
    assert to_multiset(topics_df) == {(0, "(no property)"): 32, (1, "gate"): 2}


def discover_property_kinds(spark, entry_counts):
    counts_df = create_local_dataframe(
        spark, list(entry_counts.items()), "words string, entries bigint"
    )
    return sorted(
        collect_tuples(
            property_kinds.discover_categories(counts_df).select("topic_nbr", "name")
        )
    )


def test_typo_merges_into_category_when_more_frequent_names_share_trigrams(spark):
    # Synthetic names, with a deliberate typo.
    entry_counts = {
        "guardhouse": 90,
        "boardroom": 80,
        "handrails": 70,
        "guardrail": 40,
        "guardrale": 9,
    }
    assert (
        discover_property_kinds(spark, entry_counts)
        == list(enumerate(entry_counts, 1))[:4]
    )


def test_categories_and_ids_match_brute_force_comparison(spark, as_if_large):
    rng = random.Random(2)
    names = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 12))) for _ in range(400)]
    entry_counts = {name: rng.choice([2, 2, 2, 3, 5, 16, 50]) for name in names}

    def is_trigram_match(name, text):
        name_trigrams, text_trigrams = (
            {f" {x} "[i : i + 3] for i in range(len(x))} for x in (name, text)
        )
        return len(name_trigrams & text_trigrams) / len(name_trigrams) >= 0.6

    def edit_distance(source, target):
        row = list(range(len(target) + 1))
        for source_char in source:
            prev_row, row = row, [row[0] + 1]
            for i, target_char in enumerate(target):
                row.append(
                    min(
                        row[-1] + 1,
                        prev_row[i + 1] + 1,
                        prev_row[i] + (source_char != target_char),
                    )
                )
        return row[-1]

    def is_variant(name, candidate):
        is_rare = 8 * entry_counts[name] <= entry_counts[candidate]
        return is_trigram_match(candidate, name) or (
            is_rare
            and (
                is_trigram_match(name, candidate) or edit_distance(name, candidate) <= 2
            )
        )

    sorted_names = sorted(
        entry_counts, key=lambda name: (entry_counts[name], -len(name), name)
    )
    categories = [
        x
        for i, x in enumerate(sorted_names, 1)
        if not any(is_variant(x, y) for y in sorted_names[i:])
    ]
    categories.sort(key=lambda name: (-entry_counts[name], name))
    assert discover_property_kinds(spark, entry_counts) == list(
        enumerate(categories, 1)
    )


def test_few_categories_cover_nearly_all_sample_entries(spark, sample_dir):
    entries = collect_tuples(queries.damaged_property_topics(spark, sample_dir))
    distinct_rows = fetch_sql_rows(sample_dir, "SELECT DISTINCT * FROM damages")
    assert to_multiset([row[:2] for row in entries]) == to_multiset(distinct_rows)
    topic_counts = Counter(row[3] for row in entries)
    assert 10 <= len(topic_counts) <= 30
    assert topic_counts["(other)"] < 0.01 * len(entries) and max(
        topic_counts.values()
    ) < 0.3 * len(entries)
