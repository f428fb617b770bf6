"""Test the models for holdout accuracy and data leakage."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from cardmart import schema as s
from cardmart.models import (
    anomalies,
    forecast,
    imputation,
    inactivity,
    queries,
    segments,
)
from cardmart.periods import Period
from cardmart.sources.warehouse import read_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_dataframe,
    make_transaction,
    tuples,
)


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return read_tables(spark, awkward_dir, s.TRANSACTIONS, s.MEMBERS)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def assert_matches_sql(result: pd.DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(
        result.itertuples(index=False), connect_duckdb(data_dir).sql(sql).fetchall()
    )


def assert_same_scores(expected_df, actual_df) -> None:
    expected, actual = (
        {row[:-1]: row[-1] for row in tuples(df)} for df in (expected_df, actual_df)
    )
    assert (
        expected
        and np.isfinite(list(expected.values())).all()
        and actual == pytest.approx(expected, abs=1e-9)
    )


def test_segments_are_compact(spark, sample_dir):
    result = to_pandas(queries.member_segments(spark, sample_dir))
    features_sql = """
        SELECT num_cpf_cnpj, ln(1 + count(*)), ln(1 + coalesce(sum(vlr_transacao) FILTER (vlr_transacao > 0), 0)),
            count(*) FILTER (nom_modalidade = 'CREDITO') / count(*),
            count(*) FILTER (isodow(dat_transacao) > 5) / count(*)
        FROM stg_transacoes WHERE dat_transacao >= '2025-10-01' AND dat_transacao < '2026-01-01' GROUP BY 1
    """
    assert_matches_sql(result.drop(columns="segment"), sample_dir, features_sql)

    points = result[list(segments.FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.6 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_members_with_identical_features_share_a_segment(spark, kinds):
    rows = [make_transaction(f"m{i}", amount=[None, "5"][i % kinds]) for i in range(6)]
    result = to_pandas(
        segments.segment_members(
            make_dataframe(spark, s.TRANSACTIONS, rows), Period.year(2025)
        )
    )
    assert (
        result.segment.nunique()
        == len(result.drop(columns="num_cpf_cnpj").drop_duplicates())
        == kinds
    )


def test_inactivity_prediction_meets_auc_threshold(spark, sample_dir):
    result = to_pandas(queries.inactivity_prediction(spark, sample_dir))
    outcomes_sql = """
        SELECT num_cpf_cnpj, count(*) FILTER (quarter(dat_transacao) = 3) AS n, max(quarter(dat_transacao)) = 3
        FROM stg_transacoes JOIN stg_associados USING (num_cpf_cnpj)
        WHERE year(dat_transacao) = 2025 GROUP BY 1 HAVING n > 0
    """
    assert_matches_sql(result.drop(columns="probability"), sample_dir, outcomes_sql)
    assert result.probability.between(0, 1).all()
    assert compute_roc_auc(result.probability, result.became_inactive) >= 0.65


def test_inactivity_prediction_does_not_leak_future_data(tables):
    transactions_df, members_df = tables
    history_df = transactions_df.where("dat_transacao < '2025-10-01'")
    predictions = [
        inactivity.predict_inactivity(df, members_df, date(2025, 10, 1))
        for df in (transactions_df, history_df)
    ]
    assert_same_scores(*[df.drop("became_inactive") for df in predictions])


def test_payment_mode_imputation_meets_auc_threshold(spark, sample_dir):
    result = to_pandas(queries.payment_mode_imputation(spark, sample_dir))
    subsets_sql = """
        SELECT id_transacao, if(nom_modalidade IN ('CREDITO', 'DEBITO'), 'test', 'unknown') AS subset, nom_modalidade
        FROM stg_transacoes WHERE subset = 'unknown' OR dat_transacao >= '2025-12-01'
    """
    assert_matches_sql(result.iloc[:, :3], sample_dir, subsets_sql)
    assert result.credit_probability.between(0, 1).all()
    assert (
        (result.predicted_mode == "CREDITO") == (result.credit_probability >= 0.5)
    ).all()
    test_set = result[result.subset == "test"]
    assert (
        compute_roc_auc(
            test_set.credit_probability, test_set.nom_modalidade == "CREDITO"
        )
        >= 0.70
    )


def test_payment_mode_imputation_does_not_leak_holdout_labels(tables):
    swap_sql = "CASE nom_modalidade WHEN 'CREDITO' THEN 'DEBITO' WHEN 'DEBITO' THEN 'CREDITO' ELSE nom_modalidade END"
    swapped_mode = expr(
        f"IF(dat_transacao >= '2025-12-01', {swap_sql}, nom_modalidade)"
    )
    swapped_df = tables[0].withColumn("nom_modalidade", swapped_mode)
    predictions = [
        imputation.impute_payment_modes(df, date(2025, 12, 1))
        for df in (tables[0], swapped_df)
    ]
    assert_same_scores(
        *[df.select("id_transacao", "credit_probability") for df in predictions]
    )


def test_single_class_training_data_falls_back_to_base_rate(spark):
    df = make_dataframe(
        spark,
        s.TRANSACTIONS,
        [
            make_transaction(),
            make_transaction(),
            make_transaction("other", amount=None, card=9, mode=None),
        ],
    )
    assert [
        row[1:]
        for row in tuples(imputation.impute_payment_modes(df, date(2025, 12, 1)))
    ] == [("unknown", None, 0.75, "CREDITO")]


def test_income_band_imputation_beats_majority_class_baseline(spark, sample_dir):
    result = to_pandas(queries.income_band_imputation(spark, sample_dir))
    train_set = result[result.subset == "train"]
    test_set = result[result.subset == "test"]
    assert result.predicted_band.isin(train_set.cod_faixa_renda).all()
    assert ((result.subset == "unknown") == result.cod_faixa_renda.isna()).all()
    baseline_accuracy = (
        test_set.cod_faixa_renda == train_set.cod_faixa_renda.mode().min()
    ).mean()
    assert (
        test_set.predicted_band == test_set.cod_faixa_renda
    ).mean() >= baseline_accuracy + 0.08


def test_income_band_imputation_does_not_leak_holdout_labels(tables):
    transactions_df, members_df = tables
    shifted_band = expr("cod_faixa_renda + IF(dat_associacao >= '2023-01-01', 50, 0)")
    shifted_df = members_df.withColumn("cod_faixa_renda", shifted_band)
    predictions = [
        imputation.impute_income_bands(transactions_df, df, date(2023, 1, 1))
        for df in (members_df, shifted_df)
    ]
    assert_same_scores(*[df.drop("cod_faixa_renda") for df in predictions])


@pytest.mark.parametrize("band", [7, None])
def test_income_band_imputation_handles_null_amounts(spark, band):
    members_df = make_dataframe(
        spark,
        s.MEMBERS,
        [("a", "A", None, band), ("b", "B", None, None), ("c", "C", None, None)],
    )
    transactions_df = make_dataframe(
        spark,
        s.TRANSACTIONS,
        [
            make_transaction("a", amount=None),
            make_transaction("b", amount=None),
            make_transaction("c"),
        ],
    )
    assert [
        row[-1]
        for row in tuples(
            imputation.impute_income_bands(
                transactions_df, members_df, date(2023, 1, 1)
            )
        )
    ] == [band] * 3


def test_forecast_beats_yearly_mean_baseline(spark, sample_dir):
    result = to_pandas(queries.volume_forecast(spark, sample_dir))
    counts_sql = """
        SELECT cod_cooperativa, DATE '2025-11-03' + n::INT AS day,
            count(*) FILTER (dat_transacao::DATE = DATE '2025-11-03' + n::INT),
            count(*) FILTER (dat_transacao::DATE BETWEEN '2025-01-01' AND '2025-11-02') / 306
        FROM stg_transacoes, range(28) AS days(n) GROUP BY 1, 2 HAVING min(dat_transacao) < '2025-11-03'
    """
    assert_matches_sql(result.drop(columns="forecast_count"), sample_dir, counts_sql)
    squared_errors = [
        ((result[name] - result.actual_count) ** 2).sum()
        for name in ("forecast_count", "baseline_count")
    ]
    assert (result.forecast_count >= 0).all() and squared_errors[
        0
    ] <= 0.8 * squared_errors[1]


def test_forecast_does_not_leak_future_data(tables):
    history_df = tables[0].where("dat_transacao < '2025-11-03'")
    predictions = [
        forecast.forecast_daily_counts(df, date(2025, 11, 3))
        for df in (tables[0], history_df)
    ]
    assert_same_scores(*[df.drop("actual_count") for df in predictions])


def test_forecast_is_robust_to_historical_spike(spark):
    baseline_rows = [
        make_transaction(at=datetime(2025, 6, 1) + timedelta(days=day))
        for day in range(155)
    ] * 20
    df = make_dataframe(
        spark,
        s.TRANSACTIONS,
        baseline_rows + [make_transaction(at="2025-10-28")] * 3000,
    )
    assert (
        to_pandas(forecast.forecast_daily_counts(df, date(2025, 11, 3)))
        .forecast_count.between(19, 22)
        .all()
    )


def test_forecast_training_includes_older_history(spark):
    daily_rows = [
        make_transaction(at=datetime(2025, 1, 1) + timedelta(days=day))
        for day in range(306)
    ]
    baseline_forecast, perturbed_forecast = (
        to_pandas(
            forecast.forecast_daily_counts(
                make_dataframe(spark, s.TRANSACTIONS, rows), date(2025, 11, 3)
            )
        ).forecast_count
        for rows in (daily_rows * 9, daily_rows * 9 + daily_rows[:25])
    )
    assert abs(baseline_forecast.sum() - perturbed_forecast.sum()) > 0.01


def test_city_anomaly_score_is_relative_to_member_history(spark):
    traveler_rows = [
        make_transaction("traveler", city=f"C{i % 20}") for i in range(100)
    ]
    home_city_rows = [make_transaction("local") for _ in range(9)]
    outlier_row = make_transaction("local", city="B")
    df = make_dataframe(
        spark, s.TRANSACTIONS, [*traveler_rows, *home_city_rows, outlier_row]
    )
    scores_df = anomalies.score_transactions(df, make_dataframe(spark, s.MEMBERS, []))
    scores_by_id = dict(tuples(scores_df.select("id_transacao", "city_score")))
    assert scores_by_id.pop(outlier_row[0]) > 2.3 and max(scores_by_id.values()) < 0.01


def test_injected_anomalies_score_highest_with_expected_reason(spark, as_if_large):
    noon = datetime(2025, 3, 1, 12)
    normal_rows = [
        make_transaction(
            member,
            noon + timedelta(days=day, minutes=day % 7 * 20),
            str(base_amount + day % 5),
            city=city,
        )
        for member, base_amount, city in (("small", 10, "A"), ("large", 900, "B"))
        for day in range(60)
    ]
    injected_anomalies = {
        "amount": make_transaction("small", noon + timedelta(days=60), "900"),
        "hour": make_transaction("small", noon + timedelta(days=61, hours=15)),
        "city": make_transaction("small", noon + timedelta(days=63), city="B"),
        "pace": make_transaction("small", noon + timedelta(seconds=5)),
    }
    members_df = make_dataframe(
        spark, s.MEMBERS, [("small", "S", None, 1), ("large", "L", None, 2)]
    )
    scores_df = anomalies.score_transactions(
        make_dataframe(
            spark, s.TRANSACTIONS, [*normal_rows, *injected_anomalies.values()]
        ),
        members_df,
    )
    top = to_pandas(scores_df).nlargest(4, "anomaly_score")
    assert dict(zip(top.main_reason, top.id_transacao)) == {
        reason: row[0] for reason, row in injected_anomalies.items()
    }


def test_every_transaction_gets_a_finite_anomaly_score(tables):
    result = to_pandas(anomalies.score_transactions(*tables))
    assert len(result) == result.id_transacao.nunique() == tables[0].count()
    scores = result[[*anomalies.SCORE_COLUMNS, "anomaly_score"]].to_numpy()
    assert np.isfinite(scores).all() and (scores >= 0).all()
