"""Tests that the models beat simple baselines on holdout data without leaking it into training."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product
from random import Random
from statistics import fmean, median

import numpy as np
import pytest

from lodgewatch import jobs
from lodgewatch.plans.guests.sentiment import with_sentiment
from lodgewatch.plans.models.forecast import forecast_crimes
from lodgewatch.plans.models.recommendations import (
    HOLDOUT_START_DATE,
    recommend_listings,
)
from lodgewatch.plans.models.segments import segment_zips
from lodgewatch.plans.models.topics import extract_listing_topics
from lodgewatch.session import run_concurrently
from tests.comparison import assert_same_rows, run_reference_query, runs
from tests.tables import (
    make_address,
    comment,
    make_crime,
    make_df,
    make_listing,
    write_tables,
)


@runs("listing_price_model", "awkward", "sample", "large_sample")
def test_price_model_beats_median_baseline(data, data_dir, result):
    priced_listings = [
        row for row in run_reference_query(data_dir, "typed_listings") if row.price
    ]
    holdout = [
        (row.listing_id, row.price)
        for row in priced_listings
        if row.listing_id % 5 == 0
    ]
    assert_same_rows([row[:2] for row in result.rows], holdout)
    assert all(0 < row.predicted_price < math.inf for row in result.rows)
    if data != "awkward":
        median_price = median(
            row.price for row in priced_listings if row.listing_id % 5
        )
        model_error = fmean(
            abs(math.log(row.predicted_price / row.price)) for row in result.rows
        )
        assert model_error <= 0.7 * fmean(
            abs(math.log(median_price / row.price)) for row in result.rows
        )


@runs("zip_crime_forecast", "awkward", "large_sample")
def test_forecast_beats_seasonal_naive_baseline(data, data_dir, result):
    counts = Counter(
        (row.zip_code, row.occur_timestamp.date().replace(day=1))
        for row in run_reference_query(data_dir, "typed_crimes")
        if row.zip_code and row.occur_timestamp
    )
    zip_codes = {zip_code for zip_code, month in counts if month.year < 2024}
    expected_keys = [
        (zip_code, date(2024, month, 1))
        for zip_code in zip_codes
        for month in range(1, 7)
    ]
    assert_same_rows(
        [row[:3] for row in result.rows], [(*key, counts[key]) for key in expected_keys]
    )
    assert all(0 <= row.forecast < math.inf for row in result.rows)
    if data != "awkward":
        baseline_mae = fmean(
            abs(counts[row.zip_code, row.month.replace(year=2023)] - row.actual)
            for row in result.rows
        )
        assert (
            fmean(abs(row.forecast - row.actual) for row in result.rows)
            <= 0.95 * baseline_mae
        )


@runs("arrest_outcome_model", "awkward", "sample", "large_sample")
def test_arrest_model_auc_and_calibration(data, data_dir, result):
    holdout = [
        (row.id_crime, row.status == "AR")
        for row in run_reference_query(data_dir, "typed_crimes")
        if row.status is not None
        and row.occur_timestamp
        and row.occur_timestamp.date() >= date(2023, 7, 1)
    ]
    assert_same_rows([row[:2] for row in result.rows], holdout)
    assert all(0 <= row.probability <= 1 for row in result.rows)
    if data != "awkward":
        negatives = sorted(row.probability for row in result.rows if not row.arrested)
        positives = [row.probability for row in result.rows if row.arrested]
        assert (
            fmean(
                bisect_left(negatives, p) + bisect_right(negatives, p)
                for p in positives
            )
            / 2
            / len(negatives)
            >= 0.75
        )
        assert fmean(positives + negatives) == pytest.approx(
            len(positives) / len(holdout), abs=0.04
        )


@runs("zip_crime_segments", "awkward", "sample", "large_sample")
def test_segments_cluster_zips_by_crime_distribution(data, data_dir, result):
    counts = defaultdict(Counter)
    for row in run_reference_query(data_dir, "typed_crimes"):
        if row.zip_code and row.crime_code is not None:
            counts[row.zip_code][row.crime_code] += 1
    eligible = {
        zip_code: zip_counts
        for zip_code, zip_counts in sorted(counts.items())
        if zip_counts.total() >= 50
    }
    rows = sorted(result.rows)
    codes = sorted(set().union(*eligible.values()))
    assert [row[:2] for row in rows] == [
        (zip_code, zip_counts.total()) for zip_code, zip_counts in eligible.items()
    ]

    features = np.array(
        [
            [zip_counts[code] / zip_counts.total() for code in codes]
            for zip_counts in eligible.values()
        ]
    )
    segments = np.array([row.segment for row in rows])
    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4]
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    min_distances = np.linalg.norm(features[:, None] - centroids, axis=2).min(axis=1)
    assert [row.distance for row in rows] == pytest.approx(min_distances)
    if data != "awkward":
        assert np.sum(min_distances**2) <= 0.6 * np.sum(
            (features - features.mean(axis=0)) ** 2
        )


@runs("guest_listing_recommendations", "awkward", "sample", "large_sample")
def test_recommendations_are_unseen_and_meet_minimum_hit_rate(data, data_dir, result):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for row in run_reference_query(data_dir, "typed_comments"):
        if row.reviewer_id is not None and row.review_date:
            (train if row.review_date < HOLDOUT_START_DATE else holdout)[
                row.reviewer_id
            ].add(row.listing_id)
    for row in result.rows:
        recommended[row.reviewer_id][row.listing_id] = row.rank
    catalogue = set().union(*train.values())
    candidates = {
        guest: catalogue - stays for guest, stays in train.items() if len(stays) >= 2
    }

    assert recommended.keys() <= candidates.keys()
    for guest, unseen_listings in candidates.items():
        assert recommended[guest].keys() <= unseen_listings
        assert sorted(recommended[guest].values()) == list(
            range(1, min(10, len(unseen_listings)) + 1)
        )
    if data != "awkward":
        eval_guests = [
            guest for guest in candidates if holdout[guest] & candidates[guest]
        ]
        assert (
            fmean(
                bool(holdout[guest] & recommended[guest].keys())
                for guest in eval_guests
            )
            >= 0.25
        )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (jobs.listing_price_model, "price"),
        (jobs.zip_crime_forecast, "actual"),
        (jobs.arrest_outcome_model, "arrested"),
        (jobs.guest_listing_recommendations, None),
    ],
)
def test_holdout_rows_do_not_affect_predictions(spark, tmp_path, model, outcome):
    def collect_predictions(seed: int) -> list:
        holdout_rng = Random(seed)
        train_crimes = [
            make_crime(
                n,
                f"2022-{n % 12 + 1:02d}-01",
                crm_cd=str(n % 3),
                status=["AR", "OP"][n % 2],
            )
            for n in range(40)
        ]
        data_dir = write_tables(
            tmp_path / str(seed),
            address_points=[make_address()],
            listings=[
                make_listing(
                    n, price=str(50 + n if n % 5 else holdout_rng.randrange(1, 999))
                )
                for n in range(30)
            ],
            crimes=[
                *train_crimes,
                make_crime(99, f"2024-0{seed}-01", status=["AR", "OP"][seed % 2]),
                make_crime(98, "2024-06-01"),
            ],
            listing_comments=[
                comment(n, str(n % 17), "Fine", reviewer_id=str(n % 9))
                for n in range(30)
            ]
            + [
                comment(
                    n,
                    str(holdout_rng.randrange(17)),
                    "Fine",
                    "2024-01-01",
                    reviewer_id="1",
                )
                for n in range(30, 40)
            ],
        )
        predictions_df = model(spark, data_dir)
        return predictions_df.select(
            [name for name in predictions_df.columns if name != outcome]
        ).collect()

    first_run, second_run = run_concurrently(
        spark, collect_predictions, [1, 2]
    ).values()
    assert first_run
    assert_same_rows(first_run, second_run)


@runs("comment_topics", "awkward", "sample")
def test_topic_shares_sum_to_one_per_listing(result):
    totals = Counter()
    for row in result.rows:
        totals[row.listing_id] += row.share
    assert list(totals.values()) == pytest.approx([1.0] * len(totals))
    assert len({(row.topic, *row.keywords) for row in result.rows}) == 10


def test_topic_model_recovers_synthetic_topics(spark):
    topic_words = [
        ["kitchen", "stove", "fridge", "oven", "kettle"],
        ["beach", "waves", "sand", "surf", "pier"],
    ]
    rng = Random(1)
    rows = [
        (n % 2, "The " + " and ".join(rng.choices(topic_words[n % 2], k=8)))
        for n in range(300)
    ]
    comments_df = make_df(
        spark, "listing_id bigint, comments string", [*rows, (2, None), (2, "ok")]
    )
    dominant_topics = (
        extract_listing_topics(comments_df, topics=2).filter("share > 0.8").collect()
    )
    assert {row.listing_id: set(row.keywords[:5]) for row in dominant_topics} == {
        0: set(topic_words[0]),
        1: set(topic_words[1]),
    }


def test_topic_model_covers_all_words_and_listings(spark):
    rare_words = [
        "x" + "".join(letters) for letters in product("bcdfghjklmnpqrst", repeat=4)
    ]
    rows = [
        (1, " ".join(rare_words[:-1])),
        (2, rare_words[-1]),
        (3, "很好"),
        (4, None),
        (5, "The 123"),
    ]
    shares_df = extract_listing_topics(
        make_df(spark, "listing_id bigint, comments string", rows), topics=3
    )
    totals_df = shares_df.groupBy("listing_id", "comments").sum("share")
    assert_same_rows(
        totals_df.collect(),
        [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0), (4, 0, 1.0), (5, 0, 1.0)],
    )


def test_topics_are_the_same_whether_words_are_broadcast_or_joined(spark):
    rng = Random(2)
    words = ["".join(letters) for letters in product("xyz", repeat=3)]
    rows = [
        (n % 7, " ".join(rng.choices(words[: 3 + n % 25], k=n % 9))) for n in range(80)
    ]
    comments_df = make_df(spark, "listing_id bigint, comments string", rows)

    def collect_topic_shares(common_words: int) -> list:
        return extract_listing_topics(
            comments_df, topics=2, common_words=common_words
        ).collect()

    assert_same_rows(
        *run_concurrently(spark, collect_topic_shares, [10, len(words)]).values()
    )


@runs("comment_topics", "awkward")
def test_common_word_passes_do_not_shuffle_comments(result):
    input_plans = [
        plan.partition("MapInArrow")[2]
        for plan in result.executed_plans
        if "MapInArrow" in plan
    ]
    assert input_plans and not any("Exchange" in plan for plan in input_plans)


def test_forecast_treats_missing_months_as_zero(spark):
    january_crimes = [
        ("90001", datetime(year, 1, 9)) for year in range(2020, 2024)
    ] * 30
    forecast_df = forecast_crimes(
        make_df(
            spark, "zip_code string, occur_timestamp timestamp_ntz", january_crimes
        ),
        date(2024, 1, 1),
    )
    january, *other_months = (
        row.forecast for row in forecast_df.orderBy("month").collect()
    )
    assert january > 20 and max(other_months) < 2


def test_recommendations_use_non_adjacent_stays(spark):
    stays = (
        [(1, n) for n in range(1, 9)]
        + [(2, 1), (2, 2)]
        + [(guest, 50 + guest % 9) for guest in range(10, 70)]
    )
    rows = [
        (guest, listing_id, date(2023, 1, 1 + listing_id % 9))
        for guest, listing_id in stays
    ]
    recommended_df = recommend_listings(
        make_df(spark, "reviewer_id bigint, listing_id bigint, review_date date", rows),
        date.max,
        k=6,
    )
    assert sorted(
        row.listing_id for row in recommended_df.filter("reviewer_id = 2").collect()
    ) == [3, 4, 5, 6, 7, 8]


def test_partitions_scale_with_candidates_without_changing_recommendations(
    spark, monkeypatch
):
    rng = Random(4)
    rows = [
        (guest, listing_id, date(2023, 1, 1))
        for guest in range(30)
        for listing_id in rng.sample(range(40), 2 + guest % 9)
    ]
    comments_df = make_df(
        spark, "reviewer_id bigint, listing_id bigint, review_date date", rows
    )
    expected = recommend_listings(comments_df, date.max, exchanges=1).collect()
    monkeypatch.setattr("lodgewatch.plans.models.recommendations.OFFERS_PER_TASK", 60)
    monkeypatch.setattr("lodgewatch.plans.models.recommendations.STAYS_PER_SHARE", 2)
    recommended_df = recommend_listings(comments_df, date.max, exchanges=1)
    assert_same_rows(recommended_df.collect(), expected)
    assert recommended_df.rdd.getNumPartitions() >= 30 * 16 / 60


def test_fewer_distinct_distributions_than_segments(spark):
    crimes = [("3", "a"), ("1", "b"), ("2", "a"), ("2", "a"), ("4", "a"), ("4", "b")]
    segments_df = segment_zips(
        make_df(spark, "zip_code string, crime_code string", crimes), min_crimes=1
    )
    assert sorted(segments_df.collect()) == [
        ("1", 1, 1, 0.0),
        ("2", 2, 2, 0.0),
        ("3", 1, 2, 0.0),
        ("4", 2, 3, 0.0),
    ]


def test_sentiment_scores_match_examples(spark):
    cases = {
        "SPOTLESS and quiet!": 1.0,
        "Clean, but noisy.": 0.0,
        "It wasn't very clean.": -1.0,
        "The fan never bothered us.": 1.0,
        "No lift. Lovely host.": 1.0,
        "No lift to the top but lovely views": 1.0,
        "The piano sounded great": 1.0,
        "La calle era muy ruidosa y sucia": -1.0,
        "Pas propre": -1.0,
        "Die Straße war schön ruhig.": 1.0,
        "Было не шумно": 1.0,
        "房间不干净": -1.0,
        "Two nights.": None,
        None: None,
    }
    sentiment_df = with_sentiment(
        make_df(spark, "text string", [(text,) for text in cases]), "text"
    )
    assert dict(sentiment_df.select("text", "sentiment").collect()) == cases


def test_sentiment_is_scored_per_detected_language(spark):
    cases = {
        "Das Bad ist neu.": ("de", None),
        "Unser Kind war krank.": ("de", None),
        "Wir hatten ein sauberes Zimmer mit bequemen Betten.": ("de", 1.0),
        "Die Nachbarn waren laut und es gab keinen freundlichen Empfang.": ("de", -1.0),
        "Appartement très sale.": ("fr", -1.0),
        "Les chambres sont propres et la terrasse est charmante.": ("fr", 1.0),
        "There was a sale at the shop next door.": ("en", None),
        "We were badly disappointed by the filthy towels.": ("en", -1.0),
        "Our hosts were wonderfully welcoming.": ("en", 1.0),
        "Las camas eran incómodas y los vecinos muy ruidosos.": ("es", -1.0),
        "Una casa preciosa, sin ningún problema.": ("es", 1.0),
        "Грязная и шумная квартира.": ("ru", -1.0),
        "Очень уютная студия с удобной кроватью.": ("ru", 1.0),
        "房东很热情，交通也方便。": ("zh", 1.0),
        "隔壁太吵了，让人失望。": ("zh", -1.0),
        "10/10 👍": ("und", None),
    }
    sentiment_df = with_sentiment(
        make_df(spark, "text string", [(text,) for text in cases]), "text"
    )
    assert {row.text: row[1:] for row in sentiment_df.collect()} == cases


@runs("comment_sentiment_by_zip", "awkward", "sample")
def test_sentiment_covers_all_comments_per_zip(data_dir, result):
    expected = run_reference_query(data_dir, "comment_safety_mentions")
    common_columns = ("zip_code", "comments", "crimes", "mtbc_in_days")
    assert_same_rows(
        *(
            [[row[name] for name in common_columns] for row in rows]
            for rows in (result.rows, expected)
        )
    )
    assert all(
        sum(language.comments for language in row.coverage) == row.comments
        for row in result.rows
    )
    assert all(
        row.positive + row.negative <= row.rated <= row.comments for row in result.rows
    )
    assert (
        sum(row.rated for row in result.rows)
        > sum(row.comments for row in result.rows) / 2
    )
