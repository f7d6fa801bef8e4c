"""Span-level language identification for mixed-language texts.

A word's candidate languages are those written in its script. Each candidate is scored with naive Bayes over character
unigrams, character trigrams and the whole word. Viterbi decoding then assigns a language to every word, with a penalty
for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from undertone.functions.sql import named
from undertone.llm.documents import quote_identifier, with_struct_fields
from undertone.llm.scripts import N_FEATURES, N_SCRIPTS, Alphabet, WordBatch
from undertone.llm.tasks import map_slices, iter_slices
from undertone.llm.viterbi import best_paths

UNDETERMINED = "und"
# A language is a candidate for a script if at least this fraction of its characters are in that script.
_MIN_SCRIPT_SHARE = 0.01
# Interpolation weight that smooths each language's feature frequencies towards the mean over all languages.
_SMOOTHING = 0.02
# Target size of a scoring batch, measured as text bytes times the number of languages.
_SCORE_BATCH_SIZE = 1 << 24
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the known ``languages`` and their broadcast per-feature and per-script log-likelihood tables."""

    languages: tuple[str, ...]
    tables: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_languages: int = 256,
        *,
        text: str = "text",
        lang: str = "lang",
    ) -> "LanguageIdentifier":
        """Fit the model by counting features in all rows with a language label and at least one letter in the text.

        The model uses about 0.5 MB per language. Raises ``ValueError`` if there are more than ``max_languages``.
        """
        examples = docs.selectExpr(
            f"string({quote_identifier(lang)}) AS lang",
            f"{_text_if_has_letter(text)} AS text",
        )
        examples = examples.filter("lang IS NOT NULL")
        languages = sorted(
            row.lang
            for row in examples.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(f"there are more than {max_languages} languages")
        lang_index = (
            array_position(lit(languages).cast("array<string>"), col("lang")) - 1
        )
        sparse_counts = (
            examples.mapInArrow(_count_features, "lang string, cell long, n long")
            .groupBy("lang", "cell")
            .agg(*named(n="sum(n)"))
            .select(
                lang_index.cast("short"),
                col("cell").cast("int"),
                col("n").cast("float"),
            )
            .toArrow()
        )
        counts = np.zeros((len(languages), N_FEATURES + N_SCRIPTS), np.float32)
        counts[sparse_counts[0].to_numpy(), sparse_counts[1].to_numpy()] = (
            sparse_counts[2].to_numpy()
        )
        has_counts = counts.any(axis=1)
        tables = docs.sparkSession.sparkContext.broadcast(
            _log_likelihoods(counts[has_counts])
        )
        return cls(tuple(compress(languages, has_counts)), tables)

    def predict(
        self, docs: DataFrame, switch_penalty: float = 30.0, *, text: str = "text"
    ) -> DataFrame:
        """Add three prediction columns, computed independently for each row from its full text.

        - ``lang_spans``: runs of consecutive words in the same language, as ``start, end, lang`` in code points.
        - ``lang_pred``: the language whose spans contain the most letters. Ties go to the first in sort order.
        - ``score``: that language's fraction of the letters, times its probability given the words in its spans.

        The result is ``und`` with no spans and a score of 0 if the text is null or has no letters, or if the model has
        no languages. If no known language uses a script, all languages are candidates for it.
        """

        def predict_batch(texts: pa.Array) -> list[tuple]:
            return (
                self._label(texts, switch_penalty)
                if self.languages
                else [(UNDETERMINED, 0.0, [])] * len(texts)
            )

        n_bytes = _SCORE_BATCH_SIZE // max(len(self.languages), 4)
        return with_struct_fields(
            docs,
            map_slices(
                predict_batch, expr(_text_if_has_letter(text)), _RESULT_SCHEMA, n_bytes
            ),
        )

    def _label(self, texts: pa.Array, switch_penalty: float) -> list[tuple]:
        alphabet, slice_results = Alphabet(), []
        for batch_slice in iter_slices(texts):
            words = alphabet.words(batch_slice.to_pylist())
            n_words = np.bincount(words.text, minlength=len(batch_slice))
            slice_results.append(
                (n_words, words.offset, words.length, self._scores(words))
            )
        n_words, offsets, lengths, scores = map(np.concatenate, zip(*slice_results))
        columns = best_paths(scores, n_words, switch_penalty), offsets, lengths, scores
        return list(
            map(
                self._summary,
                *(np.split(column, np.cumsum(n_words)[:-1]) for column in columns),
            )
        )

    def _scores(self, words: WordBatch) -> np.ndarray:
        """Return a word-by-language log-likelihood matrix, with ``-inf`` where the script rules out a language."""
        feature_log_probs, script_mask = self.tables.value
        starts, (unigrams, trigrams) = np.cumsum(
            words.length
        ) - words.length, words.character_features.astype(int)
        scores = script_mask[words.script]
        for lang_index in np.flatnonzero(
            np.isfinite(script_mask[np.unique(words.script)]).any(axis=0)
        ):
            log_probs = feature_log_probs[lang_index]
            ngram_scores = np.add.reduceat(
                log_probs.take(unigrams) + log_probs.take(trigrams), starts
            )
            scores[:, lang_index] += ngram_scores + log_probs.take(words.word_features)
        return scores

    def _summary(
        self,
        path: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        scores: np.ndarray,
    ) -> tuple:
        if not len(path):
            return UNDETERMINED, 0.0, []
        letter_counts = np.bincount(path, lengths)
        top_lang = letter_counts.argmax()
        log_likelihoods = scores[path == top_lang].sum(axis=0, dtype=float)
        probability = np.exp(
            log_likelihoods[top_lang] - np.logaddexp.reduce(log_likelihoods)
        )
        switches = np.flatnonzero(path[1:] != path[:-1]).tolist()
        spans = [
            (
                offsets[prev_end + 1],
                offsets[end] + lengths[end],
                self.languages[path[end]],
            )
            for prev_end, end in zip([-1, *switches], [*switches, -1])
        ]
        return (
            self.languages[top_lang],
            probability * letter_counts[top_lang] / letter_counts.sum(),
            spans,
        )


def _text_if_has_letter(text: str) -> str:
    return rf"if({quote_identifier(text)} RLIKE r'\p{{L}}', make_valid_utf8({quote_identifier(text)}), '')"


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per language in one partition. Cells from ``N_FEATURES`` onward count characters per script."""
    alphabet = Alphabet()
    totals = defaultdict(lambda: np.zeros(N_FEATURES + N_SCRIPTS, np.int64))
    for batch in batches:
        for batch_slice in iter_slices(batch):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch_slice["lang"].to_pylist(), batch_slice["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                words = alphabet.words(texts)
                np.add.at(
                    totals[language],
                    np.append(words.character_features, words.word_features).astype(
                        int
                    ),
                    1,
                )
                np.add.at(
                    totals[language][N_FEATURES:],
                    words.script.astype(int),
                    words.length,
                )
    for language, counts in totals.items():
        indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(indices)),
                "cell": indices,
                "n": counts[indices],
            }
        )


def _log_likelihoods(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    feature_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [N_FEATURES])
    )
    mean_freqs = (feature_freqs.sum(axis=0) + 1 / N_FEATURES) / (len(counts) + 1)
    is_candidate = (script_freqs >= _MIN_SCRIPT_SHARE).T
    is_candidate |= ~is_candidate.any(axis=1, keepdims=True)
    feature_log_probs = np.log(
        (1 - _SMOOTHING) * feature_freqs + _SMOOTHING * mean_freqs
    )
    return feature_log_probs.astype(np.float32), np.where(
        is_candidate, 0, -np.inf
    ).astype(np.float32)
