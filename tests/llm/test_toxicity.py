"""Tests for learning sentence-level toxicity scores from document-level labels."""

import random
import zlib
from collections import Counter

import pytest

from evenkeel.llm import queries
from evenkeel.llm.tables import load
from evenkeel.llm.toxicity import (
    ToxicityModel,
    _select_toxic_cues,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    spans_to_tuples,
    generate_random_text,
)
from tests.support import assert_same_rows, frame, collect_rows

# Nonsense words used as placeholders for insults.
INSULTS = ["zorblat", "zorblaten", "zorblatig", "quäx"]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on 12-sentence documents with at most one toxic sentence each and some label noise."""
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(600):
        sentences = [generate_random_text(rng, 8) for _ in range(12)]
        if doc_id % 5 == 0:
            sentences[rng.randrange(12)] += " " + rng.choice(INSULTS)
        rows.append((doc_id, ". ".join(sentences)))
        labels.append((doc_id, int((doc_id % 5 == 0) != (doc_id % 97 == 0))))
    labels += [(9000, 1), (9001, 0), (9002, None), (None, 1)]
    return train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        frame(spark, labels, "doc_id bigint, toxic int"),
    )


def test_returns_spans_of_toxic_sentences(spark, model):
    texts = [
        "Café bado. You Zorblat, you! Rest of it\nQUÄX",
        "An unseen form: zorblatissimo.",
        "Bado kime. Tupa.",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    actual = [
        (
            predicted,
            [
                text.encode()[start:end].decode()
                for start, end in spans_to_tuples(toxic_spans)
            ],
        )
        for text, predicted, toxic_spans in collect_rows(
            scored_df.select("text", "predicted", "offending")
        )
    ]
    assert actual == [
        (1, ["You Zorblat, you", "QUÄX"]),
        (1, ["An unseen form: zorblatissimo"]),
        (0, []),
    ]


def test_document_length_does_not_affect_prediction(spark, model):
    long_text = ". ".join(
        generate_random_text(random.Random(seed), 8) for seed in range(20_000)
    )
    scored_df = score_toxicity(
        documents(spark, [(0, long_text), (1, long_text + ". quäx")]), model
    )
    assert_same_rows(scored_df.select("doc_id", "predicted"), [(0, 0), (1, 1)])


def test_score_equals_leak_probability_without_cues(spark, model):
    scored_df = score_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    assert 0 < model.leak < 0.1
    assert_same_rows(
        scored_df.select("doc_id", "score", "predicted"),
        [(row[0], model.leak, 0) for row in EDGE_CASE_ROWS],
    )


def test_learns_stem_from_few_documents_with_distinct_word_forms(spark):
    rng = random.Random(1)
    suffixes = iter("abcdefghi")
    toxic_texts = [
        ". ".join(
            f"{generate_random_text(rng, 8)} grizzwok{next(suffixes)}" for _ in range(3)
        )
        for _ in range(3)
    ]
    # Without a suffix, the placeholder stem is a non-toxic word.
    non_toxic_texts = [f"{generate_random_text(rng, 24)} grizzwok" for _ in range(27)]
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id < 3)) for doc_id in range(30)],
        "doc_id bigint, toxic int",
    )
    model = train_toxicity(
        documents(spark, enumerate(toxic_texts + non_toxic_texts)), labels_df
    )
    scored_df = score_toxicity(
        documents(spark, [(0, "You grizzwokling."), (1, "A grizzwok.")]), model
    )
    assert_same_rows(scored_df.select("doc_id", "predicted"), [(0, 1), (1, 0)])


def test_weakly_correlated_common_word_is_not_selected_as_cue(spark):
    rows = (
        [("often quäx", True)] * 500
        + [("often", False)] * 2500
        + [("other", False)] * 2000
    )
    assert set(
        _select_toxic_cues(frame(spark, rows, "text string, label boolean"), 100)
    ) == {"quäx", "quä*"}


def test_training_on_texts_without_words_yields_no_cues(spark):
    labels_df = frame(spark, [(0, 1), (1, 0)], "doc_id bigint, toxic int")
    assert (
        train_toxicity(documents(spark, [(0, None), (1, "?!")]), labels_df).cues == ()
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel(("bad", "wors*"), (4, 1), 0.1)
    scored_df = score_toxicity(documents(spark, [(0, "bad. fine. bad worse")]), model)
    ((score, (first, second)),) = collect_rows(scored_df.select("score", "offending"))
    assert 0.3 < first["score"] < second["score"] < 0.9
    assert score == pytest.approx(
        1 - 0.9 * (1 - first["score"]) * (1 - second["score"])
    )


def test_predicts_held_out_labels_without_label_leakage(spark, data_dir, tmp_path):
    scored_df = queries.toxicity_scores(spark, data_dir)
    labels_df = load(spark, data_dir, "labels")
    for doc_id, held_out in collect_rows(scored_df.select("doc_id", "held_out")):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
    confusion = Counter(
        collect_rows(
            scored_df.filter("held_out")
            .join(labels_df, "doc_id")
            .select("toxic", "predicted")
        )
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.75
    )

    load(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels_df = labels_df.join(scored_df, "doc_id").selectExpr(
        "doc_id", "quality", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scored_df)
