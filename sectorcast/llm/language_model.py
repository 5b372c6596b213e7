"""Score documents with a hidden Markov language model trained by Baum-Welch.

Texts are split on whitespace, with A-Z lowercased and an end token appended. The vocabulary is a
table of every training word and grows with the corpus. States emit from a bounded set of symbols:
each frequent word has a dedicated symbol, and all other words are hashed into classes by their
first and last bytes. A word's probability within its class is ``(count + 1) / class total``, and
each class reserves one pseudocount for out-of-vocabulary words. As a result, training broadcasts
only a bounded model and shuffles only expected counts; the long tail of the vocabulary is joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
)

from sectorcast.llm import hmm, ragged
from sectorcast.llm.corpus import (
    PortableBroadcast,
    is_held_out,
    read_corpus,
    select_texts,
)
from sectorcast.llm.words import Words, combine_counts
from sectorcast.sources.scratch import ScratchScope, materialize

_NUM_WORD_CLASSES = 4096
_END_SYMBOL = _NUM_WORD_CLASSES
# A long word, such as an address in a boilerplate footer, counts as multiple lexicon slots.
_SLOT_BYTES = 48
_LISTED_WORD_BYTES = 4096
_SEGMENT_TOKENS = 128
_TRAINING_CHUNK_BYTES = 256 << 10
# The forward algorithm runs one step per token of the longest text, so large batches are cheaper.
_SCORING_CHUNK_BYTES = 16 << 20
_PARTIAL_SCORE_SCHEMA = """doc_id long, n_tokens long, n_known long, log_counts double, in_class double,
    symbols double, unlisted array<struct<word: binary, n: int>>"""


@dataclass(frozen=True)
class Lexicon:
    """The bounded subset of the vocabulary that is broadcast to every task.

    ``words`` and ``counts`` are sorted by descending frequency. The first ``own`` words have
    dedicated symbols.
    """

    words: pa.Array
    counts: np.ndarray
    own: int
    class_totals: np.ndarray
    n_documents: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has the ``word`` and ``count`` of all training words."""

    vocabulary: DataFrame
    lexicon: Lexicon
    chain: hmm.HiddenMarkovModel
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame,
    states: int = 12,
    iterations: int = 5,
    own_symbols: int = 8_192,
    listed_words: int = 200_000,
) -> LanguageModel:
    """Train on every token of ``docs`` for ``iterations`` Baum-Welch iterations.

    At most ``own_symbols`` words get their own emission probabilities. The counts of at most
    ``listed_words`` words are broadcast rather than joined, which does not affect scores. A null
    text is a single end token, duplicate rows all count, and empty input produces a uniform model.
    """
    texts = select_texts(docs).select("text")
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(
        vocabulary, texts.count(), own_symbols, max(listed_words, own_symbols)
    )
    n_words, n_distinct = vocabulary.select(F.sum("count"), count("*")).first()

    broadcast = partial(PortableBroadcast, docs.sparkSession)
    symbol_counts = [
        lexicon.class_totals - 1,
        [lexicon.n_documents],
        lexicon.counts[: lexicon.own],
    ]
    chain = hmm.initialize_model(np.concatenate(symbol_counts), states)
    with ScratchScope() as scratch:
        encode = partial(_encode_task, lexicon=broadcast(lexicon))
        sequences = scratch.materialize(texts.mapInArrow(encode, "symbols binary"))
        for _ in range(iterations):
            chain = hmm.reestimate(_run_e_step(sequences, chain))
    n_end_tokens = lexicon.n_documents
    return LanguageModel(
        vocabulary,
        lexicon,
        chain,
        (n_words or 0) + n_end_tokens,
        n_distinct + (n_end_tokens > 0),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` and two log10 probabilities of the full text for each row.

    ``score`` is the exact HMM likelihood over all state paths. ``base_score`` is a unigram baseline
    with add-one smoothing. A null or empty text is a single end token. Rows with null or duplicate
    ids are scored independently.
    """
    broadcast = partial(PortableBroadcast, docs.sparkSession)
    score_batches = partial(
        _score_task, lexicon=broadcast(model.lexicon), chain=broadcast(model.chain)
    )
    scored = select_texts(docs).mapInArrow(score_batches, _PARTIAL_SCORE_SCHEMA)
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    # Join skew is limited: frequent words are in the lexicon, and words are distinct per document.
    tail_counts = scored.select("row", inline("unlisted")).join(
        model.vocabulary, "word"
    )
    tail_counts = tail_counts.groupBy("row").agg(
        F.sum("n").alias("tail_known"),
        expr("sum(n * log10(count + 1))").alias("tail_counts"),
    )
    joined = scored.join(tail_counts, "row", "left").fillna(
        0, ["tail_known", "tail_counts"]
    )
    log_total = log10(model.n_tokens + model.n_distinct + 1)
    return joined.select(
        "doc_id",
        "n_tokens",
        expr("n_known + tail_known").alias("n_known"),
        (expr("log_counts + tail_counts") - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        expr("symbols + in_class + tail_counts").alias("score"),
    )


def run_language_model_scores(
    spark: SparkSession, data_dir: str, **options: int
) -> DataFrame:
    """Train with one of seven folds held out, then score all documents."""
    docs = read_corpus(spark, data_dir)
    held_out = is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out), **options)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    dictionaries = (
        Words(chunk["text"]).dictionary() for chunk in ragged.iter_chunks(batches)
    )
    return combine_counts(
        (dictionary, np.bincount(word_ids)) for dictionary, word_ids in dictionaries
    )


def _build_lexicon(
    vocabulary: DataFrame, n_documents: int, own_symbols: int, listed_words: int
) -> Lexicon:
    """Select the most frequent words using histogram thresholds to avoid a global sort."""
    is_short = length("word") <= _LISTED_WORD_BYTES
    histogram = vocabulary.filter(is_short).groupBy(floor(16 * log2("count")))
    slots = F.sum(ceil(length("word") / _SLOT_BYTES))
    histogram = sorted(histogram.agg(F.min("count"), slots).collect(), reverse=True)
    cumulative_slots = np.cumsum([n_slots for *_, n_slots in histogram])

    def get_count_threshold(max_slots: int) -> int:
        candidates = [
            min_count
            for (_, min_count, _), size in zip(histogram, cumulative_slots)
            if size <= max_slots
        ]
        return min(candidates, default=np.iinfo(np.int64).max)

    # Rarer words have too few occurrences to estimate per-state emission probabilities.
    min_symbol_count = max(get_count_threshold(own_symbols), 5)
    top_words = vocabulary.filter(
        is_short & (col("count") >= get_count_threshold(listed_words))
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    counts = top_words["count"].to_numpy()

    class_expr = expr(
        f"crc32(concat(substring(word, 1, 2), substring(word, -3))) % {_NUM_WORD_CLASSES}"
    )
    hashed_words = vocabulary.filter(~is_short | (col("count") < min_symbol_count))
    class_totals = np.ones(_NUM_WORD_CLASSES)
    for class_id, total in (
        hashed_words.groupBy(class_expr).agg(expr("sum(count + 1)")).collect()
    ):
        class_totals[class_id] += total
    n_word_symbols = int((counts >= min_symbol_count).sum())
    return Lexicon(
        top_words["word"].combine_chunks(),
        counts,
        n_word_symbols,
        class_totals,
        n_documents,
    )


def word_class(word: bytes) -> int:
    """Return the hashed class symbol for a word without a dedicated symbol."""
    return zlib.crc32(word[:2] + word[-3:]) % _NUM_WORD_CLASSES


class _SymbolEncoder:
    """Encodes texts as symbols and computes the score terms that depend only on the lexicon."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        lexicon_words = lexicon.words.to_numpy(zero_copy_only=False).tolist()
        self._places = {word: index for index, word in enumerate(lexicon_words)}
        self.dtype = np.min_scalar_type(_END_SYMBOL + lexicon.own)
        word_symbols = range(_END_SYMBOL + 1, _END_SYMBOL + 1 + lexicon.own)
        # Words missing from the lexicon get index -1, which selects the trailing sentinel entries.
        self._symbols = np.array(
            [*word_symbols, *map(word_class, lexicon_words[lexicon.own :]), 0],
            self.dtype,
        )
        self._log_counts = np.log10(np.append(lexicon.counts, 0) + 1)

    def read(
        self, texts: pa.Array
    ) -> tuple[Words, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, dictionary, word ids, and each distinct word's lexicon index and symbol."""
        words = Words(texts)
        dictionary, word_ids = words.dictionary()
        distinct_words = dictionary.to_numpy(zero_copy_only=False)
        lexicon_indices = np.array(
            [self._places.get(word, -1) for word in distinct_words.tolist()], np.int64
        )
        symbols = self._symbols[lexicon_indices]
        symbols[lexicon_indices < 0] = [
            word_class(word) for word in distinct_words[lexicon_indices < 0].tolist()
        ]
        return words, dictionary, word_ids, lexicon_indices, symbols

    def sequences(self, words: Words, symbols: np.ndarray) -> pa.Array:
        """Return each text's symbol sequence with the end symbol appended."""
        terminated = np.insert(symbols, words.bounds[1:], _END_SYMBOL)
        return ragged.to_binary(terminated, ragged.lengths_to_bounds(words.counts + 1))

    def partial_scores(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        words, dictionary, word_ids, lexicon_indices, symbols = self.read(chunk["text"])
        log_counts = self._log_counts[lexicon_indices]
        log_totals = np.log10(self.lexicon.class_totals).take(symbols, mode="clip")
        in_class_log_probs = np.where(
            symbols < _NUM_WORD_CLASSES, log_counts - log_totals, 0
        )
        is_unlisted = (lexicon_indices < 0)[word_ids]
        doc_word_keys = (
            ragged.parent_indices(words.counts)[is_unlisted] << 32
            | word_ids[is_unlisted]
        )
        doc_word_keys, term_counts = np.unique(doc_word_keys, return_counts=True)
        tail_words = [
            dictionary.take(doc_word_keys & 0xFFFFFFFF),
            pa.array(term_counts, pa.int32()),
        ]
        tail_words = pa.StructArray.from_arrays(tail_words, ["word", "n"])
        n_end_tokens = self.lexicon.n_documents
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": words.counts + 1,
                "n_known": ragged.sums(~is_unlisted, words.bounds) + (n_end_tokens > 0),
                "log_counts": ragged.sums(log_counts[word_ids], words.bounds, float)
                + log10(n_end_tokens + 1),
                "in_class": ragged.sums(
                    in_class_log_probs[word_ids], words.bounds, float
                ),
                "symbols": self.sequences(words, symbols[word_ids]),
                "unlisted": ragged.to_lists(
                    tail_words, doc_word_keys >> 32, len(chunk)
                ),
            }
        )


def _encode_task(
    batches: Iterator[pa.RecordBatch], lexicon: PortableBroadcast[Lexicon]
) -> Iterator[pa.RecordBatch]:
    encoder = _SymbolEncoder(lexicon.load())
    for chunk in ragged.iter_chunks(batches):
        words, _, word_ids, _, symbols = encoder.read(chunk["text"])
        yield pa.record_batch({"symbols": encoder.sequences(words, symbols[word_ids])})


def _run_e_step(
    sequences: DataFrame, chain: hmm.HiddenMarkovModel
) -> hmm.HiddenMarkovModel:
    """Run one E-step: accumulate expected counts per partition, then sum across partitions."""
    shape = chain.stacked().shape
    broadcast_chain = PortableBroadcast(sequences.sparkSession, chain)
    state_cols = [f"state_{state}" for state in range(shape[1])]

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = broadcast_chain.load()
        totals = np.zeros(shape)
        dtype = np.min_scalar_type(len(model.emission) - 1)
        for chunk in ragged.iter_chunks(batches, "symbols", _TRAINING_CHUNK_BYTES):
            symbols, bounds = ragged.from_binary(chunk["symbols"], dtype)
            totals += hmm.compute_expected_counts(
                model, symbols, bounds, _SEGMENT_TOKENS
            ).stacked()
        row_indices = np.flatnonzero(totals.any(1))
        yield pa.record_batch(
            [row_indices, *totals[row_indices].T.astype(np.float32)],
            ["row", *state_cols],
        )

    partial_counts = sequences.mapInArrow(
        accumulate_counts, ", ".join(["row long", *(f"{s} float" for s in state_cols)])
    )
    row_indices, *sums = (
        partial_counts.groupBy("row").sum(*state_cols).toArrow().columns
    )
    expected_counts = np.zeros(shape)
    expected_counts[row_indices.to_numpy()] = np.column_stack(sums)
    return hmm.HiddenMarkovModel.from_stacked(expected_counts)


def _score_task(
    batches: Iterator[pa.RecordBatch],
    lexicon: PortableBroadcast[Lexicon],
    chain: PortableBroadcast[hmm.HiddenMarkovModel],
) -> Iterator[pa.RecordBatch]:
    encoder = _SymbolEncoder(lexicon.load())
    model = chain.load()
    for batch in ragged.iter_chunks(batches, size=_SCORING_CHUNK_BYTES):
        scored = pa.concat_batches(
            [encoder.partial_scores(chunk) for chunk in ragged.iter_chunks([batch])]
        )
        sequences = ragged.from_binary(scored["symbols"], encoder.dtype)
        log_likelihoods = pa.array(hmm.compute_log10_likelihoods(model, *sequences))
        yield scored.set_column(
            scored.schema.names.index("symbols"), "symbols", log_likelihoods
        )
