"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text, matched character by
character with a suffix automaton. Fewer phrases indicate a closer language. A longer reference yields longer matches
by chance, so each phrase is weighted by the bits needed to encode an offset into that reference.
"""

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.text import translate
from tallymark.llm.arrays import to_code_points, concat_ranges
from tallymark.llm.automata import (
    NOWHERE,
    ROOT,
    TransitionTable,
    build_suffix_automaton,
)
from tallymark.llm.tasks import map_groups, sanitise_text, with_computed_columns
from tallymark.operators.rows import ordered_window
from tallymark.operators.staging import stage

UNDETERMINED = "und"
# Chunk size, in characters, for vectorised parsing. Each chunk starts a new phrase, affecting all languages equally.
LANE_CHARS = 256

_LETTER = r"\p{L}"
# In addition to its offset in the reference, a phrase encodes its length, or the literal for an unseen character.
_LENGTH_BITS = 8
_PASSAGE_CHARS = 400
_EXTRA_PASSAGES = 50


@dataclass(frozen=True)
class LanguageModel:
    name: str
    reference_chars: int
    automaton: TransitionTable

    @property
    def phrase_bits(self) -> float:
        return math.log2(self.reference_chars + 1) + _LENGTH_BITS


def fit_languages(
    labelled_df: DataFrame, sample_chars: int = 600_000
) -> list[LanguageModel]:
    """Fit one suffix automaton per non-null ``lang``, using the rows whose ``text`` contains a letter.

    Each full text is split into passages, which are deduplicated and sampled by hash to build the reference texts.
    The ``sample_chars`` budget is divided equally among languages, and each fills its quota if it has enough text.
    This bounds the model size, at roughly 30 bytes per sampled character.
    """
    texts_df = labelled_df.select("lang", sanitise_text().alias("text"))
    num_langs = texts_df.agg(F.count_distinct("lang")).first()[0]
    if num_langs * _PASSAGE_CHARS > sample_chars:
        raise ValueError(
            f"{num_langs} languages need a sample of at least {num_langs * _PASSAGE_CHARS} characters."
        )
    quota = sample_chars // max(num_langs, 1)
    valid_df = texts_df.where(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    sample_df = sample_passages(
        valid_df.select("lang", F.explode(passages).alias("passage")),
        quota,
        F.length("passage"),
    )
    models_df = map_groups(
        sample_df,
        "lang",
        lambda group: _build_language_model(group, quota),
        "name string, language binary",
    )
    return [
        pickle.loads(pickled_model) for _, pickled_model in sorted(models_df.collect())
    ]


def sample_passages(
    passages_df: DataFrame, quota: int, size: Column | int = 1
) -> DataFrame:
    """Sample distinct passages per ``lang`` in hash order until their total ``size`` reaches ``quota``; add ``rank``.

    Hashes are uniform, so an approximate distinct count gives a hash cutoff. Only passages below the cutoff, with a
    wide safety margin, are shuffled and ranked, which keeps their number independent of the corpus size.
    """
    hashed_df = passages_df.withColumns(
        {"lot": F.xxhash64("passage"), "size": F.lit(size)}
    )
    hashed_df = stage(hashed_df, "passages", compression="zstd")
    totals_df = hashed_df.groupBy("lang", "size").agg(
        (F.approx_count_distinct("lot") * F.col("size")).alias("total")
    )
    fraction = (2 * quota + _EXTRA_PASSAGES * F.max("size")) / F.sum("total")
    fractions = dict(totals_df.groupBy("lang").agg(fraction).collect())
    candidates_df = hashed_df.where(
        F.col("lot") / 2.0**64 + 0.5 <= translate(F.col("lang"), fractions)
    ).distinct()
    window = ordered_window(["lang"], ["lot", "passage"])
    ranked_df = candidates_df.withColumns(
        {"rank": F.row_number().over(window), "end": F.sum("size").over(window)}
    )
    return ranked_df.where(F.col("end") - F.col("size") < quota).drop("size", "end")


def identify_languages(docs_df: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, and ``bits_per_char`` under its model.

    Existing columns with these names are replaced. Predictions use only the lowercased text, which is never
    truncated, and ties go to the first model. Text that is null or has no letters gets ``und`` with score 0, as does
    all text if ``models`` is empty. Empty input gives empty output.
    """
    models_bc = docs_df.sparkSession.sparkContext.broadcast(models)
    schema = "lang_pred string, score double, bits_per_char double"
    return with_computed_columns(
        docs_df,
        sanitise_text(),
        lambda texts: _identify_batch(texts, models_bc.value),
        schema,
    )


def count_phrases(texts: pa.Array, automata: list[TransitionTable]) -> np.ndarray:
    """Count the greedy longest-match phrases per text and automaton. An unknown character counts as one phrase."""
    code_points, offsets = to_code_points(texts)
    chunk_counts = -(-np.diff(offsets) // LANE_CHARS)
    text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    starts = offsets[text_indices] + concat_ranges(0, chunk_counts) * LANE_CHARS
    lengths = np.minimum(offsets[text_indices + 1] - starts, LANE_CHARS)
    longest_first = np.argsort(-lengths, kind="stable")
    starts, active_counts = (
        starts[longest_first],
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1],
    )
    columns = [
        code_points[starts[:count] + step] for step, count in enumerate(active_counts)
    ]

    counts = np.zeros((len(texts), len(automata)))
    for index, automaton in enumerate(automata):
        states = np.full(len(starts), NOWHERE)
        phrases_per_chunk = np.zeros(len(starts), np.int32)
        for column in columns:
            states = automaton.step(states[: len(column)], column)
            unmatched = np.flatnonzero(states == NOWHERE)
            phrases_per_chunk[unmatched] += 1
            states[unmatched] = automaton.step(
                np.full(len(unmatched), ROOT), column[unmatched]
            )
        counts[:, index] = np.bincount(
            text_indices[longest_first], phrases_per_chunk, minlength=len(texts)
        )
    return counts


def _build_language_model(sample: pa.Table, max_chars: int) -> dict:
    name = sample["lang"][0].as_py()
    reference = "\n".join(pc.utf8_lower(sample.sort_by("rank")["passage"]).to_pylist())[
        :max_chars
    ]
    return {
        "name": [name],
        "language": [
            pickle.dumps(
                LanguageModel(name, len(reference), build_suffix_automaton(reference))
            )
        ],
    }


def _identify_batch(texts: pa.Array, models: list[LanguageModel]) -> dict:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_char = np.zeros(len(texts))
    is_scorable = pc.match_substring_regex(texts, _LETTER).to_numpy(
        zero_copy_only=False
    ) & bool(models)
    if is_scorable.any():
        scorable_texts = pc.utf8_lower(texts.filter(is_scorable))
        bits = count_phrases(scorable_texts, [model.automaton for model in models])
        bits *= [model.phrase_bits for model in models]
        min_bits = bits.min(axis=1)
        predictions[is_scorable] = [models[index].name for index in bits.argmin(axis=1)]
        scores[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_char[is_scorable] = (
            min_bits / pc.utf8_length(scorable_texts).to_numpy()
        )
    return {
        "lang_pred": predictions,
        "score": scores,
        "bits_per_char": pa.array(bits_per_char, mask=~is_scorable),
    }
