"""Detect toxic passages and use them to classify documents.

Each word is scored by the toxic-versus-clean log-odds of the word or its stem, smoothed with Dirichlet priors. A fixed
penalty is subtracted so that the cumulative score decreases over ordinary text. One linear scan finds all maximal
scoring segments. An extreme-value distribution fitted to clean text determines which segments are significant for the
text length, and their summed surprise scores are calibrated to a probability. A short toxic passage is therefore
detected even in a long document, where averaging would dilute it.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import (
    distinct,
    to_list_array,
    find_part_indices,
    run_offsets,
    to_struct_array,
)
from tallymark.llm.segments import (
    ExtremeValueLaw,
    Logistic,
    Segment,
    find_maximal_segments,
)
from tallymark.llm.tasks import (
    slice_batches,
    map_batches,
    sanitise_text,
    with_computed_columns,
)
from tallymark.llm.words import Words
from tallymark.operators.staging import stage

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
# A stem is a word prefix of one of these lengths followed by _STEM_MARK. Stems cover unseen inflections.
_STEM_LENGTHS = range(3, 9)
_STEM_MARK = "*"
_RESULT_SCHEMA = (
    "n_tokens long, passages array<struct<start: long, end: long, score: double, p_value: double>>, "
    "evidence double, score double"
)
# The prior assumes that about 2% of documents with no detected passage are toxic.
_PRIOR_CALIBRATION = Logistic(intercept=-4.0, slope=3.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Discriminative words and stems with their ``log_odds``.

    All other terms are neutral. See ``fit_toxicity`` for the remaining fields.
    """

    terms: pa.Array
    log_odds: np.ndarray
    word_cost: float
    significance: float
    law: ExtremeValueLaw
    calibration: Logistic

    def assess(self, texts: pa.Array) -> dict:
        tokens = _tokenize(texts)
        doc_indices, starts, ends, scores = self._segments(tokens)
        surprise = self.law.surprise(scores, tokens.counts[doc_indices])
        p_values = -np.expm1(-np.exp(np.minimum(-surprise, 50)))
        is_significant = p_values <= self.significance
        doc_indices = doc_indices[is_significant]
        surprise = surprise[is_significant]
        passages = to_struct_array(
            start=starts, end=ends, score=scores, p_value=p_values
        ).filter(is_significant)
        evidence = np.log1p(
            np.bincount(doc_indices, np.maximum(surprise, 0), minlength=len(texts))
        )
        return {
            "n_tokens": tokens.counts,
            "passages": to_list_array(
                passages, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
            ),
            "evidence": evidence,
            "score": self.calibration(evidence),
        }

    def _segments(self, tokens: Words) -> tuple[np.ndarray, ...]:
        """Return the document index, start, end and score of each maximal segment.

        Neutral words only lower the cumulative score.
        """
        codes, words = distinct(tokens.values)
        log_odds = self._best_log_odds(words.view(pa.large_string()))[codes]
        positions = np.flatnonzero(log_odds)
        doc_indices = find_part_indices(positions, tokens.offsets)
        segments = []
        for run_start, run_end in pairwise(run_offsets(doc_indices)):
            indices = (
                positions[run_start:run_end] - tokens.offsets[doc_indices[run_start]]
            )
            word_scores = log_odds[positions[run_start:run_end]]
            cumulative_scores = np.cumsum(word_scores) - (indices + 1) * self.word_cost
            columns = (
                indices,
                indices + 1,
                cumulative_scores - word_scores + self.word_cost,
                cumulative_scores,
            )
            for start, end, low, high in find_maximal_segments(
                map(Segment, *(column.tolist() for column in columns))
            ):
                segments.append((doc_indices[run_start], start, end, high - low))
        *indices, scores = np.array(segments, float).reshape(-1, 4).T.copy()
        return *(column.astype(np.int64) for column in indices), scores

    def _best_log_odds(self, words: pa.Array) -> np.ndarray:
        stems = (
            pc.utf8_replace_slice(words, length, 2**31, _STEM_MARK)
            for length in _STEM_LENGTHS
        )
        term_indices = [
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in (words, *stems)
        ]
        return np.append(self.log_odds, 0)[term_indices].max(axis=0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    prior_count: float = 1.0,
    word_cost: float = 1.0,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_labelled`` ids are sampled by hash, which also bounds the model size. ``prior_count`` is the
    Dirichlet prior per word, split between the two classes in proportion to their sizes. ``word_cost`` is subtracted
    from every word's log-odds. A segment is reported as a passage if its p-value (the probability that clean text of
    the same length has a segment scoring at least as high) is at most ``significance``.

    Null labels are ignored, conflicting labels resolve to 1, and duplicate texts count once. If either class has no
    examples, the lexicon is empty and all texts get the same score.
    """
    sampled_labels = F.broadcast(_sample_labels(labels, max_labelled))
    labelled_docs = docs.select("doc_id", sanitise_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = stage(
        labelled_docs.select("text", "toxic").distinct(),
        "labelled-texts",
        compression="zstd",
    )
    lexicon = (
        _build_lexicon(examples, prior_count)
        .where(F.col("log_odds") > word_cost)
        .toArrow()
        .sort_by("term")
    )
    terms = lexicon["term"].combine_chunks().cast(pa.large_string())
    log_odds = lexicon["log_odds"].to_numpy()
    model = ToxicityModel(
        terms, log_odds, word_cost, 1.0, ExtremeValueLaw(0.0, 1.0), _PRIOR_CALIBRATION
    )

    scored_clean_docs = _assess_documents(examples.where("toxic = 0"), model)
    # Cast to decimal so that the sum does not depend on row order.
    score = F.aggregate("passages.score", F.lit(0.0), lambda acc, x: acc + x).cast(
        "decimal(20,6)"
    )
    totals = scored_clean_docs.agg(
        F.sum(F.size("passages")), F.sum(score).cast("double"), F.sum("n_tokens")
    ).first()
    null_distribution = ExtremeValueLaw.fit(*(total or 0 for total in totals))
    model = replace(model, law=null_distribution, significance=significance)

    histogram = _collect_histogram(
        _assess_documents(examples, model), F.round("evidence", 2), F.col("toxic")
    )
    return replace(
        model, calibration=Logistic.fit(*histogram, prior=_PRIOR_CALIBRATION)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``n_tokens``, ``passages`` (token positions), ``evidence``, ``score`` and ``predicted`` to every row.

    Columns of the same name are replaced. Scores depend only on the text, which is never truncated, so duplicate rows
    get the same score. Null or empty text has no passages and the lowest score. Empty input produces empty output.
    """
    return _assess_documents(docs, model).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _assess_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        sanitise_text(),
        lambda texts: broadcast_model.value.assess(texts),
        _RESULT_SCHEMA,
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens."""
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _ASCII_SEPARATORS,
    )


def _sample_labels(labels: DataFrame, max_labelled: int) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    # Downsample first so that the number of ids shuffled for the exact limit stays proportional to that limit.
    downsampled = valid_labels.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(valid_labels.count() + 1)) < 2 * max_labelled
    )
    return (
        downsampled.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.hash("doc_id"), "doc_id")
        .limit(max_labelled)
    )


def _build_lexicon(examples: DataFrame, prior_count: float) -> DataFrame:
    """Return ``term`` and ``log_odds`` for terms whose class difference is significant given the vocabulary size.

    A stem's toxic count excludes its most toxic word, so that one insult doesn't bias all words with the same prefix.
    """
    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    partial_counts = map_batches(
        examples,
        lambda batches: map(
            _count_document_frequencies, slice_batches(batches, "text")
        ),
        "word string, clean long, toxic long",
    )
    word_counts = stage(partial_counts.groupBy("word").agg(*sums), "word-counts")
    totals = word_counts.agg(*sums, F.count("*").alias("words")).first()
    if not (totals["clean"] and totals["toxic"]):
        return word_counts.select(
            F.col("word").alias("term"), F.lit(0.0).alias("log_odds")
        ).limit(0)
    class_fractions = {
        label: totals[label] / (totals["clean"] + totals["toxic"])
        for label in ("clean", "toxic")
    }

    def log_rate(label: str) -> Column:
        return F.log1p(F.col(label) / (prior_count * class_fractions[label]))

    def deviance(label: str) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * class_fractions[label]
        return F.when(
            F.col(label) > 0, F.col(label) * F.log(F.col(label) / expected)
        ).otherwise(0)

    stem_candidates = word_counts.withColumn(
        "size", F.explode(F.lit(list(_STEM_LENGTHS)))
    ).where(F.length("word") >= F.col("size"))
    stem_counts = stem_candidates.groupBy(
        F.concat(F.left("word", "size"), F.lit(_STEM_MARK)).alias("term")
    ).agg(
        F.sum("clean").alias("clean"), (F.sum("toxic") - F.max("toxic")).alias("toxic")
    )
    term_counts = word_counts.withColumnRenamed("word", "term").unionByName(stem_counts)
    significant_terms = term_counts.where(
        deviance("clean") + deviance("toxic") >= math.log(totals["words"])
    )
    return significant_terms.select(
        "term", (log_rate("toxic") - log_rate("clean")).alias("log_odds")
    )


def _count_document_frequencies(examples: pa.RecordBatch) -> dict:
    """Count the clean and toxic documents containing each word. Repeats within a document count once."""
    tokens = _tokenize(examples["text"])
    codes, words = distinct(tokens.values)
    doc_word_pairs = np.sort(
        np.repeat(np.arange(len(examples)), tokens.counts) << 32 | codes
    )
    doc_word_pairs = doc_word_pairs[run_offsets(doc_word_pairs)[:-1]]
    codes, is_toxic = (
        doc_word_pairs & 0xFFFFFFFF,
        examples["toxic"].to_numpy()[doc_word_pairs >> 32] == 1,
    )
    clean_counts, toxic_counts = (
        np.bincount(codes[mask], minlength=len(words)) for mask in (~is_toxic, is_toxic)
    )
    return {
        "word": words.view(pa.large_string()),
        "clean": clean_counts,
        "toxic": toxic_counts,
    }


def _collect_histogram(df: DataFrame, *bins: Column) -> np.ndarray:
    """Count rows grouped by ``bins``. Return an array with one row per bin column and a final row of counts."""
    return (
        np.array(sorted(df.groupBy(*bins).count().collect()), float)
        .reshape(-1, len(bins) + 1)
        .T
    )
