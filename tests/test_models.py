"""Tests for the ML jobs, evaluated on held-out data or against a brute-force reference fit."""

import random
import shutil
from collections import Counter, defaultdict
from itertools import pairwise
from math import ceil, log1p

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from clickloom import schemas
from clickloom.learning.logistic import LogisticModel, fit_logistic
from clickloom.learning.recommender import recommend_items
from clickloom.plans import models, streams
from clickloom.plans.sql_parts import (
    COMPLETE_CLICKS,
    TIMED_EVENTS,
    seconds,
    with_session_id,
)
from tests.helpers import assert_same_rows, at, rows_of, run_sql, table

CALLS_SQL = f"SELECT ip, count(*) AS calls FROM {TIMED_EVENTS} GROUP BY ip"
CUTOFF = f"TIMESTAMPTZ '{models.CLICK_CUTOFF}'"


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def with_verdicts(scores: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    return scores.merge(
        run_sql(data_dir, "FROM ip_verdicts WHERE is_bot IS NOT NULL").to_pandas()
    )


def test_classifier_predicts_held_out_verdicts_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = models.bot_classifier(spark, sample_dir)
    assert_same_rows(scores_df.select("ip", "calls"), run_sql(sample_dir, CALLS_SQL))
    labelled = with_verdicts(scores_df.toPandas(), sample_dir)
    assert (
        labelled.in_training == (labelled.reviewed_on < models.VERDICT_CUTOFF)
    ).all()
    held_out = labelled[~labelled.in_training]
    assert roc_auc(held_out.bot_score, held_out.is_bot) > 0.9

    shutil.copy(f"{sample_dir}/activity_events.parquet", tmp_path)
    flip_labels_sql = f"SELECT * REPLACE (is_bot = (reviewed_on < '{models.VERDICT_CUTOFF}') AS is_bot)"
    verdicts = run_sql(sample_dir, f"{flip_labels_sql} FROM ip_verdicts")
    pq.write_table(verdicts, tmp_path / "ip_verdicts.parquet")
    assert rows_of(models.bot_classifier(spark, str(tmp_path))) == rows_of(scores_df)


def test_score_thresholds_are_evaluated_on_held_out_verdicts(spark, awkward_dir):
    score_by_ip = dict(
        rows_of(models.bot_classifier(spark, awkward_dir), "ip", "bot_score")
    )
    sql = f"SELECT ip, is_bot FROM ip_verdicts WHERE reviewed_on >= '{models.VERDICT_CUTOFF}'"
    held_out = rows_of(run_sql(awkward_dir, sql))
    actual = sorted(rows_of(models.bot_score_thresholds(spark, awkward_dir)))
    assert [row[0] for row in actual] == [tenths / 10 for tenths in range(1, 10)]
    for min_score, true_pos, false_pos, false_neg, true_neg, _, recall in actual:
        confusion = Counter(
            (score_by_ip.get(ip, 0) >= min_score, is_bot) for ip, is_bot in held_out
        )
        assert (true_pos, false_pos) == (confusion[True, True], confusion[True, False])
        assert (false_neg, true_neg) == (
            confusion[False, True],
            confusion[False, False],
        )
        assert recall == true_pos / (true_pos + false_neg)


def test_single_class_model_predicts_base_rate_and_round_trips(spark, tmp_path):
    train_df = table(spark, [(1.0, True), (2.0, True)], "x double, y boolean")
    model = fit_logistic(train_df, {"x": col("x")}, "y")
    model.save(spark, f"{tmp_path}/model.json")
    assert LogisticModel.load(spark, f"{tmp_path}/model.json") == model
    assert train_df.select(model.score({})).first()[0] == pytest.approx(0.75)


def test_anomaly_scores_detect_bots_without_labels(spark, sample_dir):
    scores = models.ip_anomaly_scores(spark, sample_dir).toPandas()
    labelled = with_verdicts(scores, sample_dir)
    assert roc_auc(labelled.anomaly_score, labelled.is_bot) > 0.85


def test_top_five_percent_are_flagged_as_anomalous(spark, awkward_dir):
    scores_df = models.ip_anomaly_scores(spark, awkward_dir)
    assert_same_rows(scores_df.select("ip", "calls"), run_sql(awkward_dir, CALLS_SQL))
    ranked = scores_df.toPandas().sort_values(
        ["anomaly_score", "ip"], ascending=[False, True]
    )
    assert np.isfinite(ranked.anomaly_score).all()
    assert list(ranked.flagged) == [
        rank < ceil(len(ranked) / 20) for rank in range(len(ranked))
    ]


def test_clusters_are_compact_and_converged(spark, sample_dir):
    clusters_df = models.ip_behaviour_clusters(spark, sample_dir)
    sql = f"""
        SELECT ip, sum(n)::BIGINT AS calls, sum(clicks) / calls AS click_share,
            max(n) AS peak_calls, max(categories) AS peak_categories
        FROM (SELECT ip, count(*) AS n, count(*) FILTER (event_type = 'click') AS clicks,
                  count(DISTINCT category_id) AS categories
              FROM {TIMED_EVENTS} GROUP BY ip, window_start)
        GROUP BY ip HAVING calls >= 10"""
    assert_same_rows(clusters_df.drop("cluster_no"), run_sql(sample_dir, sql))
    clusters = clusters_df.toPandas()
    points = np.c_[
        np.log(clusters.calls),
        clusters.click_share,
        np.log(clusters.peak_calls),
        np.log1p(clusters.peak_categories),
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[clusters.cluster_no == k].mean(axis=0) for k in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters.cluster_no).mean() >= 0.95
    assert ((points - centroids[clusters.cluster_no]) ** 2).sum() <= 0.45 * (
        points**2
    ).sum()


def test_gap_mixture_matches_reference_em_fit_on_individual_gaps(spark, awkward_dir):
    sql = f"""
        SELECT ln(sec - lag(sec) OVER (PARTITION BY user_id, category ORDER BY sec)) AS pause
        FROM (SELECT DISTINCT user_id, category, {seconds("event_time")} AS sec FROM {COMPLETE_CLICKS})
        QUALIFY pause IS NOT NULL"""
    log_gaps = run_sql(awkward_dir, sql)["pause"].to_numpy()[:, None]
    weight = np.array([0.5, 0.5])
    mean = np.log([30, 86400])
    std = np.ones(2)
    for _ in range(3000):
        density = weight / std * np.exp(-(((log_gaps - mean) / std) ** 2) / 2)
        posterior = density / density.sum(axis=1, keepdims=True)
        weight = posterior.mean(axis=0)
        mean = (posterior * log_gaps).sum(axis=0) / posterior.sum(axis=0)
        std = np.sqrt(
            (posterior * (log_gaps - mean) ** 2).sum(axis=0) / posterior.sum(axis=0)
        )

    between, within = rows_of(models.session_timeout_fit(spark, awkward_dir))
    assert (within[:2], between[:2]) == (
        ("within", len(log_gaps)),
        ("between", len(log_gaps)),
    )
    fitted_params = np.array([within[2:], between[2:]])
    assert fitted_params == pytest.approx(np.c_[weight, mean, std], rel=1e-6)


def test_propensity_scores_exactly_the_eligible_held_out_sessions(spark, awkward_dir):
    sql = f"""
        SELECT user_id, category, min(event_time) AS session_start, bool_or(carts) AS carted
        FROM (
            SELECT *, coalesce(event_type = 'add to cart', false) AS carts, row_number() OVER (
                PARTITION BY user_id, category, session_id
                ORDER BY event_time, product NULLS FIRST, event_type NULLS FIRST) AS place
            FROM {with_session_id(COMPLETE_CLICKS)})
        GROUP BY user_id, category, session_id
        HAVING count(*) >= 3 AND NOT bool_or(carts AND place <= 3) AND session_start >= {CUTOFF}"""
    scores_df = models.session_cart_propensity(spark, awkward_dir)
    assert_same_rows(scores_df.drop("cart_score"), run_sql(awkward_dir, sql))


def test_propensity_beats_chance_on_held_out_sessions(spark, sample_dir):
    scores = models.session_cart_propensity(spark, sample_dir).toPandas()
    assert scores.cart_score.between(0, 1).all()
    assert roc_auc(scores.cart_score, scores.carted) > 0.62


def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, sample_dir
):
    seen = defaultdict(set)
    held_out = defaultdict(set)
    sql = f"""SELECT DISTINCT user_id, event_time < {CUTOFF} AS early, category, product
        FROM {COMPLETE_CLICKS} WHERE product IS NOT NULL"""
    for user, in_training, *item in rows_of(run_sql(sample_dir, sql)):
        (seen if in_training else held_out)[user].add(tuple(item))
    popularity = Counter(item for items in seen.values() for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    recommended = defaultdict(dict)
    for user, rank, *item in rows_of(models.product_recommender(spark, sample_dir)):
        recommended[user][tuple(item)] = rank

    assert recommended.keys() == seen.keys()
    hits = baseline_hits = 0
    for user, ranks in recommended.items():
        assert list(ranks.values()) == list(range(1, 11))
        assert ranks.keys() <= popularity.keys() - seen[user]
        hits += len(held_out[user].intersection(ranks))
        unseen = [item for item in popular_items if item not in seen[user]]
        baseline_hits += len(held_out[user].intersection(unseen[:10]))
    assert hits > 1.2 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(9)
    products = [f"p{i:02d}" for i in range(30)]
    paths = {
        f"u{user}": rng.choices(products, k=rng.choice([1, 3, 8, 60]))
        for user in range(40)
    }
    transitions = Counter(
        frozenset(pair) for path in paths.values() for pair in pairwise(path)
    )
    popularity = Counter(product for path in paths.values() for product in set(path))
    expected = []
    for user, path in paths.items():
        # Clicks are a minute apart, so each one except the last also adds a minute of dwell time.
        interest = {
            seen: log1p(weight) for seen, weight in Counter(path + path[:-1]).items()
        }
        scores = {
            item: max(
                interest[seen] * transitions[frozenset((seen, item))]
                for seen in interest
            )
            for item in popularity.keys() - path
        }
        top_items = sorted((-scores[item], -popularity[item], item) for item in scores)[
            :3
        ]
        expected += [(user, rank, item) for rank, (*_, item) in enumerate(top_items, 1)]

    rows = [
        ("c", p, user, at(60 * n), None)
        for user in paths
        for n, p in enumerate(paths[user])
    ]
    actual_df = recommend_items(table(spark, rows, schemas.CLICKS), count=3)
    assert rows_of(actual_df.drop("category")) == sorted(expected)


def test_recommends_all_unseen_items_when_few_remain(spark):
    views = {"all": "ABC", "most": "AB", "one": "CC"}
    rows = [
        ("c", p, user, at(n), None) for user in views for n, p in enumerate(views[user])
    ]
    actual_df = recommend_items(table(spark, rows, schemas.CLICKS))
    assert rows_of(actual_df.drop("category")) == [
        ("most", 1, "C"),
        ("one", 1, "B"),
        ("one", 2, "A"),
    ]


def test_online_scoring_retrains_as_verdicts_accumulate(spark, sample_dir):
    scores = streams.stream_online_bot_scoring(spark, sample_dir).toPandas()
    training_sizes = scores.groupby("model_version").model_examples.max()
    assert len(training_sizes) > 1 and training_sizes.is_monotonic_increasing
    assert (scores.model_version <= scores.batch_id).all()
    latest = with_verdicts(
        scores.sort_values("batch_id").groupby("ip").tail(1), sample_dir
    )
    assert roc_auc(latest.bot_score, latest.is_bot) > 0.85
