"""Document toxicity scoring with sentence-level attribution, trained on document-level labels only.

A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores. A sentence's
score is a logistic function of its cues (word and word stem features). Training on document labels attributes
toxicity to the sentences whose cues recur only in toxic documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    xxhash64,
)

from evenkeel.llm import batches, noisy_or
from evenkeel.llm.batches import NOT_ALPHANUMERIC, TokenizedBatch
from evenkeel.llm.corpus import labelled_sample, with_struct_fields

_STEM_LENGTHS = range(3, 9)
# A stem counts once per distinct word form in a text, capped so that no single text dominates.
_MAX_OCCURRENCES = 3
_MIN_TOXIC_TEXTS = 3
# Minimum log-likelihood ratio for selecting a cue. Out of tens of thousands of words, few reach it by chance.
_MIN_EVIDENCE = 8.0
# Minimum association with toxicity, from 0 (base rate) to 1 (always toxic). In a large sample, common words show
# weak but significant associations, and their many occurrences would be collected only to get zero weight.
_MIN_CUE_ASSOCIATION = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: `cues` (stems end in `*`), their `weights`, and `leak`, the score of a text with no cues."""

    cues: tuple[str, ...]
    weights: tuple[float, ...]
    leak: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 128 * 1024 * 1024,
    max_cues: int = 8192,
) -> ToxicityModel:
    """Train on the `toxic` column of `labels`, using a sample capped at about `max_rows` texts and `max_bytes`.

    Spark counts all words and stems in the sample and selects the `max_cues` with the strongest evidence of toxicity.
    Only their occurrences are collected to fit the weights. Without labels, every text gets the same score.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows, max_bytes)
    cues = _select_toxic_cues(sample, max_cues)
    cues_udf = batches.text_udf(
        docs.sparkSession,
        partial(_extract_cues, cues=cues),
        "array<struct<sentence:int,cue:int>>",
    )
    features_df = sample.select(
        xxhash64("text").alias("draw"), "label", cues_udf("text").alias("found")
    )
    bags = features_df.toArrow().sort_by("draw")

    doc_cues = bags["found"].combine_chunks()
    doc_ids = doc_cues.value_parent_indices().to_numpy()
    occurrences = doc_cues.flatten()
    is_new_sentence = (np.diff(doc_ids, prepend=-1) != 0) | (
        np.diff(occurrences.field("sentence"), prepend=-1) != 0
    )
    weights, leak = noisy_or.fit(
        features=occurrences.field("cue").to_numpy(),
        instances=np.cumsum(is_new_sentence) - 1,
        bags=doc_ids[is_new_sentence],
        labels=bags["label"].to_numpy().astype(bool),
    )
    nonzero_ids = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(cues[index] for index in nonzero_ids),
        tuple(weights[nonzero_ids].tolist()),
        leak,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add the toxicity `score`, `predicted` label (1 or 0) and `offending` sentences for each `text`.

    A sentence is offending if its own `score` reaches `threshold`. Its `start` and `end` are UTF-8 byte offsets
    spanning its first to last word. Sentences end at a line break, or at `.`, `!` or `?` followed by a space.

    A null or empty text gets the model's leak as its score. Scores depend only on the text, and each row is
    scored independently, without a shuffle.
    Empty input returns an empty result, and existing columns with the same names are replaced.
    """
    schema = "struct<score:double,offending:array<struct<start:bigint,end:bigint,score:double>>>"
    score_udf = batches.text_udf(
        docs.sparkSession,
        partial(_score_batch, model=model, threshold=threshold),
        schema,
    )
    return with_struct_fields(docs, score_udf("text")).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def _select_toxic_cues(sample: DataFrame, max_cues: int) -> list[str]:
    """Select the cues that are overrepresented in toxic texts, using a likelihood-ratio test."""
    (prior,) = sample.agg((count_if("label") + 0.5) / (count("*") + 1)).first()
    total_count = col("sightings")
    toxic_count = col("toxic")
    toxic_rate = toxic_count / total_count
    non_toxic_term = coalesce(
        (total_count - toxic_count) * log((1 - toxic_rate) / (1 - prior)), lit(0)
    )
    batches.limit_arrow_batch_size(sample.sparkSession)
    ranked_cues = (
        sample.mapInArrow(
            _count_cues,
            "cue string, sightings bigint, toxic bigint, toxic_texts bigint",
        )
        .groupBy("cue")
        .agg(
            *(F.sum(name).alias(name) for name in ("sightings", "toxic", "toxic_texts"))
        )
        .filter(
            (col("toxic_texts") >= _MIN_TOXIC_TEXTS)
            & (toxic_rate >= prior + _MIN_CUE_ASSOCIATION * (1 - prior))
        )
        .withColumn("evidence", toxic_count * log(toxic_rate / prior) + non_toxic_term)
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "cue")
    )
    return [row.cue for row in ranked_cues.take(max_cues)]


def _count_cues(sample: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sample:
        words = TokenizedBatch(batch["text"], NOT_ALPHANUMERIC, lower=True)
        cues = _build_word_forms(words).dictionary_encode()
        num_cues = len(cues.dictionary)
        doc_ids, cue_ids = _map_words_to_cues(
            *batches.distinct_pairs(words.owners, words.codes), cues.indices
        )
        pairs, form_counts = np.unique(doc_ids * num_cues + cue_ids, return_counts=True)
        doc_ids, cue_ids = np.divmod(pairs, num_cues)
        occurrences = np.minimum(form_counts, _MAX_OCCURRENCES)
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[doc_ids]
        weights = {
            "sightings": occurrences,
            "toxic": occurrences * is_toxic,
            "toxic_texts": is_toxic,
        }
        counts = {
            name: np.bincount(cue_ids, weight, num_cues).astype(np.int64)
            for name, weight in weights.items()
        }
        yield pa.record_batch({"cue": cues.dictionary.cast(pa.string()), **counts})


def _build_word_forms(words: TokenizedBatch) -> pa.Array:
    """Return the lowercased vocabulary followed by its stems of each length; null unless the word is longer."""
    lowercased = pc.utf8_lower(words.vocabulary)
    lengths = pc.utf8_length(lowercased)
    stems = (
        pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_replace_slice(lowercased, length, 2**31, "*"),
            None,
        )
        for length in _STEM_LENGTHS
    )
    return pa.concat_arrays([lowercased, *stems])


def _map_words_to_cues(
    parent_ids: np.ndarray, codes: np.ndarray, form_to_cue: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of parent (document or sentence) IDs and cue IDs for each cue of each word in `codes`."""
    word_to_cues = (
        form_to_cue.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)
    )
    matched_indices = np.flatnonzero((word_to_cues >= 0).any(axis=0)[codes])
    cues = word_to_cues[:, codes[matched_indices]]
    return (
        np.broadcast_to(parent_ids[matched_indices], cues.shape)[cues >= 0],
        cues[cues >= 0],
    )


class _SentenceBatch(NamedTuple):
    """Sentence spans with their document IDs (`owners`), and (sentence ID, cue ID) pairs in `holders` and `cues`."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    holders: np.ndarray
    cues: np.ndarray


def _split_sentences(
    texts: pa.Array, cues: list[str] | tuple[str, ...]
) -> _SentenceBatch:
    words = TokenizedBatch(texts, NOT_ALPHANUMERIC, lower=True)
    chars = np.frombuffer(words.data.translate(bytes.maketrans(b"!?", b"..")), np.uint8)
    terminators = np.flatnonzero(
        (chars == ord("\n")) | ((chars == ord(".")) & (np.roll(chars, -1) == ord(" ")))
    )
    bounds = batches.sorted_distinct(
        np.append(np.searchsorted(words.starts, terminators), 0)
    )
    sentence_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    form_to_cue = pc.index_in(
        _build_word_forms(words), pa.array(cues, pa.large_string())
    )
    pairs = batches.distinct_pairs(
        *_map_words_to_cues(sentence_ids, words.codes, form_to_cue)
    )
    doc_ids = words.owners[bounds[:-1]]
    offsets = words.offsets[doc_ids]
    return _SentenceBatch(
        doc_ids,
        words.starts[bounds[:-1]] - offsets,
        words.ends[bounds[1:] - 1] - offsets,
        *pairs,
    )


def _extract_cues(texts: pa.Array, cues: list[str]) -> pa.Array:
    sentences = _split_sentences(texts, cues)
    occurrences = batches.to_struct_array(
        sentence=sentences.holders, cue=sentences.cues
    )
    return batches.to_list_array(
        occurrences, sentences.owners[sentences.holders], len(texts)
    )


def _score_batch(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    sentences = _split_sentences(texts, model.cues)
    weight_sums = np.bincount(
        sentences.holders,
        np.array(model.weights)[sentences.cues],
        len(sentences.owners),
    )
    hazards = noisy_or.hazards(weight_sums)
    scores = -np.expm1(-hazards)
    is_offending = scores >= threshold
    offending = batches.to_struct_array(
        start=sentences.starts, end=sentences.ends, score=scores
    ).filter(is_offending)
    return batches.to_struct_array(
        score=1
        - (1 - model.leak)
        * np.exp(-np.bincount(sentences.owners, hazards, len(texts))),
        offending=batches.to_list_array(
            offending, sentences.owners[is_offending], len(texts)
        ),
    )
