import math
import zlib
from collections import Counter, defaultdict

import pytest

from rollbook.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
    score_documents,
    train_model,
)
from rollbook.llm.queries import language_model_scores
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import assert_rows


def tokenize(text: str | None) -> list:
    return [*split_words(text), "end"]


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney, with n-grams stored as word tuples."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(ngram[1:] for ngram in self.counts[size + 1])
        self.kept = {}
        self.total = Counter()
        self.taken = defaultdict(float)
        for counts in self.counts.values():
            counts_of_counts = Counter(counts.values())
            discounts = estimate_discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.taken[ngram[:-1]] += discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count

    def grams(self, text: str | None) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.kept.get(ngram, 0) + self.taken[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_discounts_follow_the_published_formula():
    assert estimate_discounts([60, 20, 10, 5]) == pytest.approx((0.6, 1.1, 1.8))
    assert (
        estimate_discounts([5, 0, 0, 0])
        == estimate_discounts([9, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey(["a b a b c", "b a", "", "a b d"], order=3)
    for context in [("start", "start"), (b"a", b"b"), (b"x", b"b"), (b"x", b"y")]:
        vocabulary = [*model.counts[1], (b"unknown",)]
        assert sum(
            model.probability(context + word) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_saved_model_scores_match_reference(spark, tmp_path, order):
    path = str(tmp_path / "a model")
    train_model(make_documents(spark, edge_case_rows()).repartition(3), path, order)
    reference = ReferenceKneserNey([text for _, text in edge_case_rows()], order)
    rows = [
        *edge_case_rows(),
        (20, generate_text(20, 300)),
        (21, f"unheard {generate_text(9, 30)} of"),
    ]
    scores = score_documents(
        make_documents(spark, rows), KneserNeyModel.load(spark, path)
    )
    expected = [
        (doc_id, len(tokenize(text)), reference.score(text)) for doc_id, text in rows
    ]
    assert_rows(scores.select("doc_id", "n_tokens", "score"), expected)


def test_empty_model_gives_unknown_words_probability_one_and_is_not_overwritten(
    spark, tmp_path
):
    model = train_model(make_documents(spark, []), str(tmp_path))
    assert_rows(
        score_documents(make_documents(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(make_documents(spark, []), model).isEmpty()
    with pytest.raises(FileExistsError):
        train_model(make_documents(spark, []), str(tmp_path))


def test_query_trains_on_90_percent_and_beats_unigram_baseline_on_held_out_documents(
    spark, small_dir
):
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 10 == 0, text)
        for doc_id, text in read_parquet_rows(small_dir)
    ]
    training = [text for _, held_out, text in rows if not held_out]
    reference = ReferenceKneserNey(training, 3)
    counts = Counter(token for text in training for token in tokenize(text))
    total = counts.total()

    def expected_metrics(text: str) -> tuple:
        token_counts = [counts[token] for token in tokenize(text)]
        score = reference.score(text)
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            base_score,
            score,
            10 ** (-score / len(token_counts)),
        )

    result = language_model_scores(spark, small_dir)
    assert_rows(
        result,
        [
            (doc_id, held_out, *expected_metrics(text))
            for doc_id, held_out, text in rows
        ],
    )
    assert (
        result.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )
