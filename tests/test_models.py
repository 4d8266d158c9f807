"""Tests that the models outperform their baselines on held-out cases without data leakage."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import fmean, median

import pytest

from docketline.models import anomalies, appeal, duration, filings
from docketline.queries import models, periods
from tests import brute_force
from tests.made_up import make_amounts, case, make_states
from tests.support import assert_same_rows, rows_of, read_table_rows


def get_state_timestamps(row: dict, state_name: str) -> list[datetime]:
    return [
        ts for ts, state in brute_force.get_distinct_steps(row) if state == state_name
    ]


def assign_data_split(row: dict) -> dict:
    return {
        "case_ref": row["case_ref"],
        "data_split": "test" if row["case_ref"][-1:] in ("0", "1", "2") else "train",
    }


def get_unique_cases_with_state(data_dir: str, state_name: str) -> list[dict]:
    master = read_table_rows(data_dir, "case_master")
    ref_counts = Counter(row["case_ref"] for row in master)
    return [
        row
        for row in master
        if ref_counts[row["case_ref"]] == 1 and get_state_timestamps(row, state_name)
    ]


def drop_column(column: str, rows: list[dict]) -> list[dict]:
    return [{key: value for key, value in row.items() if key != column} for row in rows]


def test_duration_model_outperforms_median_baseline(spark, data_dir):
    expected = []
    for row in get_unique_cases_with_state(data_dir, "Demanda"):
        filed_at = get_state_timestamps(row, "Demanda")[0]
        durations = [
            (ts - filed_at) / timedelta(days=1)
            for ts in get_state_timestamps(row, "Sentencia")
            if ts >= filed_at
        ]
        expected.append(
            assign_data_split(row) | {"actual_days": min(durations, default=None)}
        )
    rows = rows_of(models.predict_case_duration(spark, data_dir))
    assert_same_rows(drop_column("predicted_days", rows), expected)
    assert all(0 <= row["predicted_days"] < math.inf for row in rows)

    labelled_rows = [row for row in rows if row["actual_days"] is not None]
    test_rows = [row for row in labelled_rows if row["data_split"] == "test"]
    if len(test_rows) >= 300:
        train_median = median(
            row["actual_days"] for row in labelled_rows if row["data_split"] == "train"
        )
        model_mae = fmean(
            abs(row["predicted_days"] - row["actual_days"]) for row in test_rows
        )
        assert model_mae <= 0.9 * fmean(
            abs(train_median - row["actual_days"]) for row in test_rows
        )


def test_appeal_model_meets_minimum_auc(spark, data_dir):
    expected = []
    for row in get_unique_cases_with_state(data_dir, "Sentencia"):
        judged_at = get_state_timestamps(row, "Sentencia")[0]
        appealed = any(
            judged_at < ts <= judged_at + timedelta(days=90)
            for ts in get_state_timestamps(row, "Recurso")
        )
        expected.append(
            assign_data_split(row)
            | {
                "appealed": (
                    appealed if judged_at <= periods.APPEALS_KNOWN_UNTIL else None
                )
            }
        )
    rows = rows_of(models.predict_appeal(spark, data_dir))
    assert_same_rows(drop_column("appeal_prob", rows), expected)
    assert all(0 <= row["appeal_prob"] <= 1 for row in rows)

    test_rows = [
        row
        for row in rows
        if row["data_split"] == "test" and row["appealed"] is not None
    ]
    if len(test_rows) >= 300:
        appealed, not_appealed = (
            [row["appeal_prob"] for row in test_rows if row["appealed"] is label]
            for label in (True, False)
        )
        assert (
            fmean(
                (pos > neg) + (pos == neg) / 2
                for pos in appealed
                for neg in not_appealed
            )
            >= 0.6
        )


@pytest.mark.parametrize(
    ("model", "arguments", "moment", "column"),
    [
        (duration, [], "Demanda", "predicted_days"),
        (appeal, [periods.APPEALS_KNOWN_UNTIL], "Sentencia", "appeal_prob"),
    ],
    ids=["duration", "appeal"],
)
def test_saved_model_has_no_test_label_leakage(
    awkward_dir, frame, tmp_path, model, arguments, moment, column
):
    def mask_test_outcome(row: dict) -> dict:
        if assign_data_split(row)["data_split"] == "train":
            return row
        return row | {
            "estado": [
                element for element in row["estado"] if element["estado"] == moment
            ]
        }

    master = read_table_rows(awkward_dir, "case_master")
    train_result = model.train(
        frame("case_master", master), str(tmp_path / "first"), *arguments
    )
    model.train(
        frame("case_master", list(map(mask_test_outcome, master))),
        str(tmp_path / "second"),
        *arguments,
    )
    assert train_result.quality["test_cases"] > 0

    scored_df = model.score(
        frame("case_master", get_unique_cases_with_state(awkward_dir, moment)),
        str(tmp_path / "second"),
    )
    assert_same_rows(scored_df, train_result.predictions.select("case_ref", column))
    unseen_case = case(
        "new",
        make_states((moment, 1)),
        make_amounts((1e308, 1)),
        procedimiento=None,
        juzgado="Juzgado 99",
    )
    assert (
        0
        <= model.score(
            frame("case_master", [unseen_case]), str(tmp_path / "second")
        ).first()[column]
        < math.inf
    )


def test_forecast_outperforms_per_court_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    first_week = date(2025, 1, 6)
    master = read_table_rows(data_dir, "case_master")
    weekly_filings = Counter()
    for row in master:
        for filed_at in get_state_timestamps(row, "Demanda")[:1]:
            weekly_filings[
                row["juzgado"], (filed_at.date() - first_week).days // 7
            ] += 1
    expected = [
        {
            "juzgado": court,
            "week_start": first_week + timedelta(weeks=week),
            "actual_filings": weekly_filings[court, week],
        }
        for court in {row["juzgado"] for row in master}
        for week in range(7)
    ]
    rows = rows_of(models.forecast_court_filings(spark, data_dir))
    assert_same_rows(drop_column("predicted_filings", rows), expected)

    def compute_mse(predict) -> float:
        return fmean((predict(row) - row["actual_filings"]) ** 2 for row in rows)

    baseline_mse = compute_mse(
        lambda row: fmean(
            weekly_filings[row["juzgado"], week] for week in range(-52, 0)
        )
    )
    assert compute_mse(lambda row: row["predicted_filings"]) <= 0.8 * baseline_mse


def test_forecast_has_no_lookahead_leakage(frame):
    def run_forecast(filing_days):
        master = [
            case(str(day), make_states(("Demanda", day))) for day in filing_days
        ] + [case("idle", juzgado=None)]
        return filings.forecast_court_filings(
            frame("case_master", master), date(2024, 6, 3), 2
        ).drop("actual_filings")

    baseline_df = run_forecast(range(-400, 2))
    assert_same_rows(run_forecast([*range(-400, 2), *[2] * 50]), baseline_df)
    assert {
        (row["juzgado"], row["predicted_filings"]) for row in rows_of(baseline_df)
    } == {("Juzgado 1", 7.0), (None, 0.0)}


def test_route_pace_and_amount_anomalies_rank_first(frame):
    def make_case(
        ref: str, second_state="Contestación", days=10, final_amount=4_800.0
    ) -> dict:
        return case(
            ref,
            make_states(("Demanda", 0), (second_state, days)),
            make_amounts((5_000.0, 0), (final_amount, days)),
        )

    inliers = [make_case(f"usual {i}", days=8 + i % 5) for i in range(300)]
    outliers = [
        make_case("route", second_state="Recurso"),
        make_case("pace", days=900),
        make_case("amounts", final_amount=90_000.0),
    ]
    model = anomalies.fit_surprisal_model(
        anomalies.extract_observations(frame("case_master", inliers + outliers[:2]))
    )
    observations = anomalies.extract_observations(
        frame("case_master", inliers + outliers)
    )
    ranked = rows_of(
        anomalies.rank_anomalies(observations, model).orderBy("anomaly_rank")
    )
    assert {row["case_ref"] for row in ranked[:3]} == set(anomalies.ASPECTS)
    for row in ranked[:3]:
        assert (
            max(anomalies.ASPECTS, key=lambda aspect, row=row: row[f"{aspect}_bits"])
            == row["case_ref"]
        )


def test_every_case_is_ranked_by_anomaly_score(spark, data_dir):
    rows = rows_of(models.learned_timeline_anomalies(spark, data_dir))
    distinct_cases = {
        repr(row): row["case_ref"] for row in read_table_rows(data_dir, "case_master")
    }
    assert sorted(row["case_ref"] for row in rows) == sorted(distinct_cases.values())
    scores = sorted((row["anomaly_score"] for row in rows), reverse=True)
    assert all(
        row["anomaly_rank"] == scores.index(row["anomaly_score"]) + 1 for row in rows
    )
