"""Word-based language identification with backoff to character n-grams.

Implements HeLI (Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification", 2016). Words are lowercased sequences of letters and combining marks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, struct

from flowlens.llm.frames import (
    Workspace,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from flowlens.llm.words import (
    TokenizedTexts,
    bounds_of,
    chunks,
    concat_ranges,
    mix64,
    string_hashes,
    window_hashes,
)
from flowlens.runtime import collect_if_small, create_local_dataframe, share

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# Smoothing factor: unseen features are assumed this many times rarer than the rarest known one.
UNSEEN_RARITY = 10
# Maximum number of word counts a task buffers before aggregating and flushing them.
MAX_PENDING_COUNTS = 400_000

_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
_WHOLE_WORD = 0


class LanguageModel:
    """Language classifier that stores per-language gains for words and character n-grams.

    A gain is a feature's log frequency minus that of an unseen feature, so missing entries are 0.
    """

    def __init__(self, languages: list[str], entries: pa.Table, max_order: int):
        entries = entries.sort_by("language")
        features, feature_ids = np.unique(
            entries["feature"].to_numpy(), return_inverse=True
        )
        self.languages = languages
        self.max_order = max_order
        self._features = pd.Index(features)
        self._slots = feature_ids.astype(np.int32)
        self._gains = entries["gain"].to_numpy()
        self._bounds = (
            entries["language"].to_numpy().searchsorted(range(len(languages) + 1))
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` based only on each row's full `text`, without a shuffle.

        Predicts the language with the highest mean log frequency per word, breaking ties in code
        point order. `score` is its per-word likelihood, normalized over all languages plus an
        unknown-language baseline in which every word has the minimum known frequency. Null text
        and text without letters get `und` with score 0, as does all text if the model is empty.
        All rows are preserved, and existing `lang_pred` and `score` columns are replaced.
        """
        shared_model = share(docs.sparkSession, self)
        prediction = apply_text_udf(
            lambda texts: shared_model.value.classify(texts),
            "struct<lang_pred: string, score: double>",
        )
        return with_struct_fields(docs, prediction)

    def classify(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.split(texts).folded(_NON_LETTER_PATTERN)
        sums = [words.totals(gains) for gains in self._word_gains(words.vocabulary)]
        means = np.array([*sums, np.zeros(len(texts))]) / np.maximum(words.sizes, 1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        language_ids = np.where(has_letter, means.argmax(axis=0), len(self.languages))
        probs = np.exp(means.max(axis=0)) / (
            np.exp(means[:-1]).sum(axis=0) + UNSEEN_RARITY
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        scores = np.where(language_ids < len(self.languages), probs, 0.0)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _word_gains(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the mean feature gain per word, one language at a time to bound memory usage."""
        word_ids, feature_ids = map(
            np.concatenate, zip(*self._known_features(words), strict=True)
        )
        n_known = np.maximum(np.bincount(word_ids, minlength=len(words)), 1)
        gains = np.zeros(len(self._features), self._gains.dtype)
        for start, end in pairwise(self._bounds):
            gains[self._slots[start:end]] = self._gains[start:end]
            yield np.bincount(word_ids, gains[feature_ids], len(words)) / n_known
            gains[self._slots[start:end]] = 0

    def _known_features(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word and feature indices; unknown words back off to their longest known n-grams."""
        unmatched = np.arange(len(words))
        for kind in (_WHOLE_WORD, *range(self.max_order, 0, -1)):
            features, word_ids = _features(words.take(unmatched), kind)
            feature_ids = self._features.get_indexer(features.view(np.int64))
            yield unmatched[word_ids[feature_ids >= 0]], feature_ids[feature_ids >= 0]
            unmatched = np.delete(unmatched, word_ids[feature_ids >= 0])


def fit_language_model(
    docs: DataFrame, max_order: int = 5, max_entries: int = 4_000_000
) -> LanguageModel:
    """Fit a model on `text` and `lang`, skipping rows where `lang` is null.

    Rows are not deduplicated. Words and n-grams are pruned with the same relative frequency
    threshold for every language, chosen so that the model has at most `max_entries` entries.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    with Workspace(spark) as workspace:
        word_counts = (
            labelled.mapInArrow(_count_words, "lang string, text string, n bigint")
            .groupBy("lang", "text")
            .agg(F.sum("n").alias("n"))
        )
        counts = workspace.store(
            word_counts.mapInArrow(
                partial(_count_features, max_order),
                "lang string, kind int, feature bigint, n bigint",
            )
            .groupBy("lang", "kind", "feature")
            .agg(F.sum("n").alias("n"))
        )
        totals_df = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
        if (
            totals := collect_if_small(totals_df, MAX_LANGUAGES * (max_order + 1))
        ) is None:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = sorted(set(totals["lang"].to_pylist()))
        lookup_df = create_local_dataframe(
            spark,
            [
                (*row.values(), languages.index(row["lang"]))
                for row in totals.to_pylist()
            ],
            "lang string, kind int, total bigint, language smallint",
        )
        min_freq = max(totals.num_rows, 1) / max_entries
        freq = col("n") / col("total")
        gain = log(freq / min_freq * UNSEEN_RARITY).cast("float").alias("gain")
        frequent_df = counts.join(broadcast(lookup_df), ["lang", "kind"]).where(
            freq >= min_freq
        )
        entries = frequent_df.select("feature", "language", gain).toArrow()
        return LanguageModel(languages, entries, max_order)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Return the original rows whose predicted language scores above `min_score`.

    The default keeps text that mixes two known languages and rejects text in unknown scripts.
    """
    predictions = model.predict(docs.select("text", struct("*").alias("row")))
    return predictions.where(col("score") > min_score).select("row.*")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []

    def flush_counts() -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(buffer).group_by(["lang", "text"], use_threads=False)
        buffer.clear()
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    for chunk in (chunk for batch in batches for chunk in chunks(batch)):
        for lang in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            words = TokenizedTexts.split(texts).folded(_NON_LETTER_PATTERN)
            n = np.bincount(words.codes, minlength=len(words.vocabulary))
            counts = pa.table(
                {"lang": pa.repeat(lang, len(n)), "text": words.vocabulary, "n": n}
            )
            buffer.append(counts.filter(n > 0))
        if sum(map(len, buffer)) > MAX_PENDING_COUNTS:
            yield from flush_counts()
    if buffer:
        yield from flush_counts()


def _count_features(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert word counts to feature counts for whole words and n-grams up to `max_order`."""
    for chunk in (chunk for batch in batches for chunk in chunks(batch)):
        for kind in range(max_order + 1):
            features, word_ids = _features(chunk["text"], kind)
            keys = {
                "lang": chunk["lang"].take(word_ids),
                "kind": np.full(len(word_ids), kind, np.int32),
                "feature": features.view(np.int64),
            }
            table = pa.table({**keys, "n": chunk["n"].take(word_ids)})
            sums = table.group_by(list(keys), use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from sums.rename_columns({"n_sum": "n"}).to_batches()


def _features(words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes and the index of the word each came from.

    `kind` is 0 for whole words or n for character n-grams. For n >= 2, words are padded with a
    space on each side.
    """
    if kind == _WHOLE_WORD:
        return string_hashes(words), np.arange(len(words))
    pad = " " if kind > 1 else ""
    padded = "".join(
        f"{pad}{word}{pad}" for word in words.to_numpy(zero_copy_only=False)
    )
    char_hashes = mix64(np.frombuffer(padded.encode("utf-32-le"), "<u4"))
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(pad)
    n_ngrams = np.maximum(lengths - kind + 1, 0)
    starts = concat_ranges(bounds_of(lengths)[:-1], n_ngrams)
    return window_hashes(char_hashes, kind)[starts], np.repeat(
        np.arange(len(words)), n_ngrams
    )
