"""Tests for the account pair classifier. All names and addresses are synthetic."""

import math
import statistics
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.models.account_pairs import build_pair_features, train_and_score
from rollbook.models.queries import account_pair_classifier
from rollbook.workspace import shared_folder
from tests.support import make_dataframe, members

PAIRS_SCHEMA = "member_id bigint, other_id bigint, same_person int, held_out boolean"
ACCOUNTS = [
    {
        "member_id": 1,
        "name": "anna82",
        "email": "anna@mail.example",
        "joined": 1_500_000_000,
    },
    {
        "member_id": 2,
        "name": "Anna82x",
        "email": "anna@mail.example",
        "joined": 1_500_000_600,
        "referred_by": 1,
    },
    {"member_id": 3, "name": "bert", "email": "bert@mail.example", "joined": -(2**63)},
    {"member_id": 4},
    {"member_id": None, "name": "anna82"},
]


def score_pairs(spark, pairs):
    scored_df = train_and_score(
        build_pair_features(
            members(spark, ACCOUNTS + ACCOUNTS[:1]),
            make_dataframe(spark, PAIRS_SCHEMA, pairs),
        )
    )
    rows = scored_df.collect()
    assert len(rows) == len(pairs)
    return {(row.member_id, row.other_id): row.match_score for row in rows}


def test_scores_are_symmetric_and_null_for_unknown_accounts(spark):
    labeled_pairs = [
        (1, 2, 1, False),
        (1, 3, 0, False),
        (2, 3, 0, False),
        (1, 99, 1, False),
    ]
    scores = score_pairs(
        spark,
        [
            *labeled_pairs,
            (2, 1, None, False),
            (3, 4, None, False),
            (None, 1, None, False),
        ],
    )
    assert scores[1, 2] == scores[2, 1] > 0.5 > scores[1, 3]
    assert 0 < scores[3, 4] < 1
    assert scores[1, 99] is scores[None, 1] is None


def test_held_out_labels_are_excluded_from_training(spark):
    assert score_pairs(spark, [(1, 2, 1, True), (1, 3, 0, True)]) == {
        (1, 2): 0.5,
        (1, 3): 0.5,
    }


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    predictions = (
        account_pair_classifier(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .dropna()
        .collect()
    )
    assert (
        statistics.fmean(
            row.same_person for row in predictions if row.match_score >= 0.5
        )
        >= 0.85
    )
    assert (
        statistics.fmean(
            row.match_score >= 0.5 for row in predictions if row.same_person
        )
        >= 0.7
    )


def test_unpaired_accounts_count_toward_frequencies_but_are_not_featurized(spark):
    unpaired_accounts = [
        {
            "member_id": key,
            "name": f"anna{key}",
            "email": f"box{key}@mail.example",
            "ip_address": "10.0.0.1",
        }
        for key in range(100, 5_100)
    ]
    pairs_df = make_dataframe(
        spark, PAIRS_SCHEMA, [(1, 2, 1, False), (1, 2, 0, True), (3, 3, 1, False)]
    )
    workspace = Path(shared_folder(spark))
    existing_files = set(workspace.rglob("part-*.parquet"))
    features_df = build_pair_features(
        members(spark, ACCOUNTS + unpaired_accounts), pairs_df
    )
    staged_files = set(workspace.rglob("part-*.parquet")) - existing_files
    similar_pair_features = [
        1,
        1,
        0,
        1,
        1,
        0,
        0,
        0,
        math.log(len(unpaired_accounts) + 1),
        *[0] * 11,
        1,
        1,
        1,
        1,
        0,
        1,
        0,
    ]
    self_pair_features = [*[0] * 16, 1, 1, 0, 0, 1, 0, 0, 0, 1, 0, 0]
    actual = [row.features for row in features_df.orderBy("member_id").collect()]
    assert actual == [
        pytest.approx(similar_pair_features),
        pytest.approx(similar_pair_features),
        self_pair_features,
    ]
    assert sum(pq.read_metadata(file).num_rows for file in staged_files) < 1.1 * len(
        unpaired_accounts
    )
