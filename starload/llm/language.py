"""Word-based language identification, with backoff to progressively shorter character n-grams for unknown words.

See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016). Words are lowercased
runs of letters and marks. N-grams are extracted after padding the word with a space on each side.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.arrays import (
    to_code_points,
    hash_values,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    shingle_hashes,
    split_words,
    iter_text_slices,
    build_normalization_table,
)
from starload.llm.runtime import ship_library, stored, materialize_result, expand_struct
from starload.operators.joins import lookup

UNDETERMINED = "und"
WHOLE_WORD_WIDTH = 0
SLICE_BYTES = 2**23

# Smoothing: a feature unseen in a language is treated as this many times rarer than one occurrence in the language
# with the most training data.
UNSEEN_FEATURE_PENALTY = 10

NORMALIZATION_TABLE = build_normalization_table(
    bytes(byte for byte in range(128) if chr(byte) not in ascii_letters)
)


def train_language_model(
    labelled_df: DataFrame, longest_ngram: int = 4, max_features: int = 2_000_000
) -> DataFrame:
    """Train on rows with non-null ``text`` and ``lang``, and return the model as a DataFrame that can be saved.

    The model has one row per ``lang``, ``width`` (n-gram length, or 0 for a word) and hashed ``feature``. ``gain`` is
    the feature's log frequency relative to an unseen feature. All words are counted, including those in duplicate rows.
    Each language and width then keeps its most frequent features, up to an equal share of ``max_features``; ties are
    kept or pruned together. This bounds the model size, and rarer words are scored by backoff.
    """
    ship_library(labelled_df.sparkSession)
    return materialize_result(
        labelled_df.sparkSession,
        lambda: _compute_weights(
            _aggregate_feature_counts(labelled_df, longest_ngram), max_features
        ),
    )


def identify_language(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the full ``text``.

    A word in any language's vocabulary is scored by its log frequency in each language. Any other word gets the mean
    score of its longest known n-grams. The prediction is the language with the highest mean over all words, with ties
    broken by name. The score is that language's probability for an average word, so mixed-language texts and
    unsupported languages score low regardless of length.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is empty.
    Rows are scored independently, so IDs and duplicates have no effect.
    """
    ship_library(docs.sparkSession)
    scorer_broadcast = docs.sparkSession.sparkContext.broadcast(
        _Scorer.of(model.toArrow())
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                scorer_broadcast.value.predict(texts[chunk])
                for chunk in iter_text_slices(texts, SLICE_BYTES)
            ]
        )

    return expand_struct(docs, predict.asNondeterministic()(F.make_valid_utf8("text")))


@dataclass(frozen=True)
class _FeatureIndex:
    """Sparse (CSR) index of the features of one width. Feature i's entries span ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def add_means(
        self, scores: np.ndarray, word_indices: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Add the mean gains of each word's known features to ``scores`` in place. Return a mask of the updated rows."""
        feature_ids = (
            pc.index_in(features, pa.array(self.hashes)).fill_null(-1).to_numpy()
        )
        word_indices = word_indices[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        known_counts = np.bincount(word_indices, minlength=len(scores))
        entry_counts = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = concat_ranges(self.offsets[feature_ids], entry_counts)
        rows = np.repeat(word_indices, entry_counts)
        flat_indices = rows * scores.shape[1] + self.languages[entries]
        np.add.at(
            scores.reshape(-1), flat_indices, self.gains[entries] / known_counts[rows]
        )
        return known_counts > 0


@dataclass(frozen=True)
class _Scorer:
    """Array-backed form of the model, with ``widths`` in backoff order."""

    languages: list[str]
    widths: dict[int, _FeatureIndex]

    @classmethod
    def of(cls, model: pa.Table) -> "_Scorer":
        languages = model["lang"].unique().sort()
        index_by_width = {}
        for width in sorted(
            model["width"].unique().to_pylist(),
            key=lambda width: (width != WHOLE_WORD_WIDTH, -width),
        ):
            rows = model.filter(pc.equal(model["width"], width)).sort_by("feature")
            hashes, counts = np.unique(rows["feature"].to_numpy(), return_counts=True)
            language_ids = pc.index_in(rows["lang"], languages).to_numpy()
            index_by_width[width] = _FeatureIndex(
                hashes, counts_to_offsets(counts), language_ids, rows["gain"].to_numpy()
            )
        return cls(languages.to_pylist(), index_by_width)

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([UNDETERMINED, *self.languages])
        label_ids = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        if self.languages:
            mean_gains = self._mean_gains(texts)
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            label_ids = has_letter * (mean_gains.argmax(axis=0) + 1)
            scores = has_letter / np.exp(mean_gains - mean_gains.max(axis=0)).sum(
                axis=0
            )
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), pa.array(scores)], ["lang_pred", "score"]
        )

    def _mean_gains(self, texts: pa.Array) -> np.ndarray:
        """Return mean gains with shape (languages, texts), scoring each distinct word only once."""
        words, counts = _tokenize(texts)
        encoded = words.dictionary_encode()
        scores = np.zeros((len(encoded.dictionary), len(self.languages)))
        unscored = np.arange(len(scores))
        for width, feature_index in self.widths.items():
            features, parent_indices = _extract_features(
                encoded.dictionary.take(unscored), width
            )
            unscored = unscored[
                ~feature_index.add_means(scores, unscored[parent_indices], features)[
                    unscored
                ]
            ]
        token_ids, parent_indices = (
            encoded.indices.to_numpy(),
            counts_to_parent_indices(counts),
        )
        return np.array(
            [
                np.bincount(parent_indices, gains[token_ids], len(texts))
                for gains in scores.T
            ]
        ) / np.maximum(counts, 1)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " ")),
        NORMALIZATION_TABLE,
    )


def _extract_features(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of the given width and the index of each feature's source word."""
    if width == WHOLE_WORD_WIDTH:
        return hash_values(words).view(np.int64), np.arange(len(words))
    padding, separator = (
        pa.scalar(text, words.type) for text in (b" " if width > 1 else b"", b"")
    )
    code_points, lengths = to_code_points(
        pc.binary_join_element_wise(padding, words, padding, separator)
    )
    hashes, counts = shingle_hashes(code_points, lengths, width)
    word_indices = counts_to_parent_indices(counts)
    is_full_width = lengths[word_indices] >= width
    return hashes[is_full_width].view(np.int64), word_indices[is_full_width]


def _aggregate_feature_counts(labelled_df: DataFrame, longest_ngram: int) -> DataFrame:
    """Count features by language and width. Words are aggregated first to avoid extracting n-grams per occurrence."""
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    ).dropna()
    words_df = texts_df.mapInArrow(_count_words, "lang string, word binary, n long")
    features_df = (
        words_df.groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            partial(_count_features, longest_ngram=longest_ngram),
            "lang string, width int, feature long, n long",
        )
    )
    return stored(
        features_df.groupBy("lang", "width", "feature").agg(F.sum("n").alias("n"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_slices(texts, SLICE_BYTES):
                words, counts = _tokenize(texts[chunk])[0].value_counts().flatten()
                columns = [
                    pa.repeat(language, len(words)),
                    words.cast(pa.binary()),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "word", "n"])


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[pa.RecordBatch]:
    for word_counts in (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_slices(batch["word"], SLICE_BYTES // 2)
    ):
        for width in range(longest_ngram + 1):
            features, word_indices = _extract_features(word_counts["word"], width)
            keys = {
                "lang": word_counts["lang"].take(word_indices),
                "width": np.full(len(word_indices), width, np.int32),
            }
            feature_counts = pa.table(
                keys | {"feature": features, "n": word_counts["n"].take(word_indices)}
            )
            aggregated = feature_counts.group_by(
                ["lang", "width", "feature"], use_threads=False
            ).aggregate([("n", "sum")])
            yield from aggregated.rename_columns({"n_sum": "n"}).select(
                feature_counts.column_names
            ).to_batches()


def _compute_weights(counts_df: DataFrame, max_features: int) -> DataFrame:
    """Prune rare features and compute gains. The frequency cutoff comes from a histogram to avoid ranking features."""
    histogram_df = stored(counts_df.groupBy("lang", "width", "n").count())
    group_quota = max_features // max(
        histogram_df.select("lang", "width").distinct().count(), 1
    )
    frequency_window = Window.partitionBy("lang", "width").orderBy(F.desc("n"))
    flagged_df = histogram_df.withColumn(
        "fits", F.sum("count").over(frequency_window) <= group_quota
    )
    stats_df = flagged_df.groupBy("lang", "width").agg(
        F.min(F.when(F.col("fits"), F.col("n"))).alias("least_n"),
        F.sum(F.col("n") * F.col("count")).alias("total"),
    )
    stats_df = stored(
        stats_df.withColumn(
            "largest_total", F.max("total").over(Window.partitionBy("width"))
        )
    )
    gain = F.log(
        F.col("n") / F.col("total") * F.col("largest_total") * UNSEEN_FEATURE_PENALTY
    ).cast("float")
    retained_df = lookup(counts_df, stats_df, ["lang", "width"], "inner").filter(
        "n >= least_n"
    )
    return retained_df.select("lang", "width", "feature", gain.alias("gain"))
