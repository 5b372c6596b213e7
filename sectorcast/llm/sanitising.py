"""Redaction of personal identifiers and the terms that reveal them, based on information content.

The protected entities are the identifiers in the corpus. An entity ``e`` has information content
``-log p(e)``, and a term ``t`` in the same text discloses their pointwise mutual information,
``log(p(e, t) / (p(e) p(t)))``. All probabilities are document frequencies divided by the corpus
size. A term's disclosure score is the ratio of the two: 1 for a name that only ever occurs with one
address, and about 0 for a common word. See Sánchez and Batet, "C-sanitized: A Privacy Model for
Document Redaction and Sanitization" (2016).

Every entity-term pair is scored, with no minimum count. Because low counts overestimate
``p(e | t)``, it is also smoothed towards ``p(e)``, and a term is revealing only if its score still
meets the threshold after smoothing.

Shuffles are limited to counts, the words of texts that contain an identifier, and the texts that
may contain a revealing term.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from sectorcast.llm import ragged
from sectorcast.llm.corpus import to_valid_utf8, skew_safe_left_join, read_corpus
from sectorcast.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    Span,
    normalize_identifier,
    find_adjacent_identifiers,
    find_identifiers,
)
from sectorcast.llm.words import ALPHANUMERIC, Words, combine_counts
from sectorcast.sources.scratch import ScratchScope, materialize

_TERM_PATTERN = re.compile(r"[A-Za-z0-9\x80-\U0010FFFF]+")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_OBSERVATION_TYPE = pa.struct(
    {
        "digest": pa.int64(),
        "entities": pa.list_(pa.int64()),
        "words": pa.list_(pa.binary()),
        "distances": pa.list_(pa.int32()),
    }
)
_SPARK_HASH_SEED = 42
_MAX_FILTER_BITS = 26


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for detecting and redacting revealing terms.

    A term is revealing if both its observed and smoothed disclosure scores reach
    ``generalise_from``. Smoothing adds ``prior_documents`` pseudo-documents in which the term and
    entity co-occur only by chance. Distinct texts that share a passage count as separate evidence,
    while exact duplicates count once.

    Every word in a text co-occurs with its identifiers once, even if unrelated. The text in which a
    pair is closest, ``d`` words apart, therefore has weight ``d ** -distance_decay``, and each
    additional text has weight 1 regardless of distance. A decay of 0 flags all the rarest words in
    any text that contains an identifier.

    A revealing term is replaced with [NAME], [NUMBER] or [WORD], or deleted if its observed score
    reaches ``remove_from``. This applies to all texts if ``everywhere`` is true, and otherwise only
    to texts that contain an identifier.
    """

    prior_documents: float = 2.0
    distance_decay: float = 1.0
    generalise_from: float = 0.8
    remove_from: float = 0.99
    everywhere: bool = True


def find_revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the ``word`` and maximum ``disclosure`` score of each term the policy redacts."""
    texts = docs.select(to_valid_utf8()).fillna("")
    n_docs = texts.count()
    observations = texts.mapInArrow(
        _observation_task, from_arrow_type(_OBSERVATION_TYPE)
    )
    observations = observations.groupBy(*observations.columns).agg(
        count("*").alias("copies")
    )
    with ScratchScope() as scratch:
        observations = scratch.materialize(observations)
        pairs = scratch.advance(
            observations, _find_candidate_pairs(observations, n_docs, policy, scratch)
        )
        doc_freqs = texts.mapInArrow(
            _count_document_frequencies, "word binary, count long"
        )
        doc_freqs = doc_freqs.groupBy("word").agg(F.sum("count").alias("with_term"))
        doc_freqs = scratch.materialize(
            doc_freqs.join(pairs.select("word").distinct(), "word", "semi")
        )

        p_entity_given_term = col("together") / greatest("with_term", "together")
        is_revealing = _is_revealing(
            p_entity_given_term, col("pair_texts"), col("distance"), n_docs, policy
        )
        scored = skew_safe_left_join(pairs, doc_freqs, ["word"], "entity").where(
            is_revealing
        )
        scored = scored.select(
            "word",
            _observed_disclosure(p_entity_given_term, n_docs).alias("disclosure"),
        )
        return materialize(
            scored.groupBy("word").agg(F.max("disclosure").alias("disclosure"))
        )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's sanitised ``text``, redacted ``spans``, and other columns as ``row``.

    Identifiers are replaced with [EMAIL], [IP], [CARD] or [PHONE]; overlapping identifiers are
    merged and use the first one's placeholder. Span offsets refer to the original text. Identifier
    spans come first, then those from ``find_adjacent_identifiers``, then revealing terms with kind
    ``term``.

    Null texts stay null and have no spans, invalid UTF-8 bytes become U+FFFD, and long texts are
    never truncated. Duplicate rows are preserved and get identical results. An entity that occurs
    in every document has zero information content, so no term reveals it. Empty input produces
    empty output.
    """
    revealing_terms = find_revealing_terms(docs, policy)
    other_columns = [
        docs[f"`{name}`"] for name in docs.columns if name.lower() != "text"
    ]
    rows = docs.select(struct(*other_columns).alias("row"), to_valid_utf8())
    output_schema = StructType([*rows.schema]).add(
        "spans", from_arrow_type(_SPANS_TYPE)
    )
    screen = partial(
        _screen_texts,
        suspicious=_TermFilter(revealing_terms),
        everywhere=policy.everywhere,
    )

    unflagged = rows.mapInArrow(
        partial(_sanitise_unflagged, screen=screen, policy=policy), output_schema
    )
    flagged = rows.mapInArrow(
        partial(_select_flagged, screen=screen),
        StructType([*rows.schema]).add(
            "suspects", from_arrow_type(pa.list_(pa.binary()))
        ),
    )
    flagged = materialize(flagged.withColumn("key", monotonically_increasing_id()))
    candidates = flagged.select("key", explode("suspects").alias("word"))
    confirmed = skew_safe_left_join(candidates, revealing_terms, ["word"], "key").where(
        "disclosure IS NOT NULL"
    )
    confirmed = confirmed.groupBy("key").agg(
        expr("collect_list((word, disclosure)) AS terms")
    )
    flagged = flagged.join(confirmed, "key", "left").select("row", "text", "terms")
    return unflagged.unionByName(
        flagged.mapInArrow(partial(_sanitise_flagged, policy=policy), output_schema)
    )


def sanitise_documents(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Sanitise ``text`` and update ``n_chars`` if present, keeping the columns of ``docs``."""
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(size("spans") > 0, length).otherwise(
            col("row.n_chars")
        )
    columns = [
        updated_columns.get(name.lower(), col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return sanitise(docs, policy).select(*columns)


def run_personal_data(spark: SparkSession, data_dir: str, **policy: float) -> DataFrame:
    """List the identifiers and revealing terms in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[f] for f in Span._fields))
        )
        return array_join(formatted, ",")

    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return sanitise(docs, SanitisationPolicy(**policy)).select(
        "row.doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


class _TermFilter:
    """Blocked Bloom filter of at most 8 MB over the ``word`` column of a DataFrame.

    Each word sets two bits in one 64-bit block to keep false positives rare, since a false positive
    on a common word would flag most texts.
    """

    def __init__(self, terms: DataFrame) -> None:
        index_bits = min(terms.count().bit_length() + 12, _MAX_FILTER_BITS)
        hashes = terms.select(xxhash64("word").alias("hash"))
        block_mask = expr("bit_or((1L << int(hash & 63)) | (1L << int(hash >>> 58)))")
        blocks = hashes.groupBy(expr(f"pmod(hash, {1 << index_bits}) >> 6")).agg(
            block_mask
        )
        block_indices, block_values = blocks.toArrow().columns
        bitmap = np.zeros(1 << (index_bits - 6), np.int64)
        bitmap[block_indices.to_numpy()] = block_values.to_numpy()
        self._bitmap = terms.sparkSession.sparkContext.broadcast(bitmap)

    def passes(self, words: Collection[bytes]) -> np.ndarray:
        bitmap = self._bitmap.value
        hashes = map(xxhash.xxh64_intdigest, words, repeat(_SPARK_HASH_SEED))
        hashes = np.fromiter(hashes, np.uint64, len(words)).view(np.int64)
        blocks = bitmap[(hashes >> 6) % len(bitmap)]
        return (blocks >> (hashes & 63) & blocks >> (hashes >> 58 & 63) & 1).astype(
            bool
        )


def _find_candidate_pairs(
    observations: DataFrame,
    n_docs: int,
    policy: SanitisationPolicy,
    scratch: ScratchScope,
) -> DataFrame:
    """Return text-level co-occurrence counts for all entity-word pairs that could be revealing.

    Disclosure increases monotonically with the evidence and with ``p(e | t)``, so a pair is pruned
    only if it would miss the threshold even with ``p(e | t) = 1``.
    """
    max_probability = lit(1.0)
    entity_texts = col("entity_texts")
    distance = col("distance")
    cooccurrences = observations.join(
        _aggregate_entity_mentions(observations, scratch), "digest"
    )
    cooccurrences = cooccurrences.selectExpr(
        "*", "inline(arrays_zip(words, distances)) AS (word, distance)"
    )
    distance_lower_bound = when(entity_texts == 1, distance).otherwise(1)
    cooccurrences = cooccurrences.where(
        _is_revealing(
            max_probability, entity_texts, distance_lower_bound, n_docs, policy
        )
    )
    pairs = cooccurrences.groupBy("entity", "word", "with_entity", "entity_texts").agg(
        F.sum("copies").alias("together"),
        count("*").alias("pair_texts"),
        F.min("distance").alias("distance"),
    )
    is_candidate = _is_revealing(
        max_probability, col("pair_texts"), distance, n_docs, policy
    )
    return pairs.where(distance.isNotNull() & is_candidate)


def _aggregate_entity_mentions(
    observations: DataFrame, scratch: ScratchScope
) -> DataFrame:
    """Return each text's entities with their document counts and distinct text counts.

    Entities that occur in exactly the same texts have identical scores, so only one representative
    is kept. This avoids pairing a directory page's words with every address unique to that page.
    """
    mentions = observations.select(
        "digest", "copies", explode("entities").alias("entity")
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        count("*").alias("entity_texts"),
        bit_xor("digest").alias("found_in"),
    )
    equivalent_entities = entities.groupBy("with_entity", "entity_texts", "found_in")
    entities = scratch.materialize(
        equivalent_entities.agg(F.min("entity").alias("entity")).drop("found_in")
    )
    mentions = skew_safe_left_join(
        mentions.drop("copies"), entities, ["entity"], "digest"
    )
    return scratch.materialize(mentions.where("with_entity IS NOT NULL"))


def _disclosure_score(p_entity_given_term: Column, p_entity: Column) -> Column:
    """Compute disclosure from ``p(e | t)`` and ``p(e)``, or null if ``p(e)`` is 1."""
    return 1 - try_divide(ln(p_entity_given_term), ln(p_entity))


def _observed_disclosure(p_entity_given_term: Column, n_docs: int) -> Column:
    return _disclosure_score(p_entity_given_term, col("with_entity") / n_docs)


def _is_revealing(
    p_entity_given_term: Column,
    texts: Column,
    distance: Column,
    n_docs: int,
    policy: SanitisationPolicy,
) -> Column:
    """Check whether a pair's observed and smoothed disclosure scores both reach the threshold.

    ``texts`` is the number of distinct texts that contain the pair.
    """
    p_entity = col("entity_texts") / n_docs
    prior_weight = policy.prior_documents
    evidence = texts - 1 + F.pow(distance, -float(policy.distance_decay))
    smoothed = _disclosure_score(
        (evidence + prior_weight * p_entity)
        / (evidence / p_entity_given_term + prior_weight),
        p_entity,
    )
    threshold = policy.generalise_from
    return (_observed_disclosure(p_entity_given_term, n_docs) >= threshold) & (
        smoothed >= threshold
    )


def _split_terms(text: str) -> list[bytes]:
    return text.encode().translate(ALPHANUMERIC).split()


def _iter_texts_with_identifiers(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and identifier spans of each text that contains an identifier."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    for row_idx, text in zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist()
    ):
        if spans := find_identifiers(text):
            yield row_idx, text, spans


def _observation_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in ragged.iter_chunks(batches):
        rows = [
            _build_observation(text, spans)
            for _, text, spans in _iter_texts_with_identifiers(chunk["text"])
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _OBSERVATION_TYPE))


def _build_observation(
    text: str, spans: list[Span]
) -> tuple[int, list[int], list[bytes], list[int | None]]:
    """Return a text's digest, entities, distinct words, and each word's distance to an identifier.

    Words that occur only inside identifiers have a distance of ``None``. They are still included,
    for consistency with the terms' document frequencies.
    """
    gaps, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        gaps.append(_split_terms(text[cursor : span.start]))
        cursor = max(cursor, span.end)
    gaps.append(_split_terms(text[cursor:]))
    min_distances = dict.fromkeys(_split_terms(text))
    for words_by_distance in (*map(reversed, gaps[:-1]), *gaps[1:]):
        for distance, word in enumerate(words_by_distance, 1):
            min_distances[word] = min(distance, min_distances.get(word) or distance)
    entities = sorted({_hash(normalize_identifier(text, span)) for span in spans})
    return _hash(text), entities, list(min_distances), list(min_distances.values())


def _hash(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode()), "big", signed=True)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial document frequencies for every word in one partition."""

    def count_chunk(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        words = Words(chunk["text"], ALPHANUMERIC)
        vocabulary, word_ids = words.dictionary()
        _, doc_word_ids = ragged.distinct_pairs(
            ragged.parent_indices(words.counts), word_ids
        )
        return vocabulary, np.bincount(doc_word_ids, minlength=len(vocabulary))

    return combine_counts(map(count_chunk, ragged.iter_chunks(batches)))


def _screen_texts(
    texts: pa.Array, suspicious: _TermFilter, everywhere: bool
) -> tuple[dict[int, list[Span]], dict[int, list[bytes]]]:
    """Return the identifier spans and candidate revealing terms, both keyed by row index."""
    identifiers = {
        row_idx: spans for row_idx, _, spans in _iter_texts_with_identifiers(texts)
    }
    if not everywhere:
        texts = pc.if_else(np.isin(np.arange(len(texts)), list(identifiers)), texts, "")
    words = Words(texts.fill_null(""), ALPHANUMERIC)
    vocabulary, word_ids = words.dictionary()
    vocabulary = vocabulary.to_numpy(zero_copy_only=False)
    hits = np.flatnonzero(suspicious.passes(vocabulary)[word_ids])
    candidates = {}
    for row_idx, word_id in zip(
        *ragged.distinct_pairs(
            ragged.parent_indices(words.counts)[hits], word_ids[hits]
        )
    ):
        candidates.setdefault(int(row_idx), []).append(vocabulary[word_id])
    return identifiers, candidates


def _select_flagged(
    batches: Iterator[pa.RecordBatch], screen: partial
) -> Iterator[pa.RecordBatch]:
    for chunk in ragged.iter_chunks(batches):
        _, candidates = screen(chunk["text"])
        flagged = chunk.take(pa.array(list(candidates), pa.int64()))
        yield flagged.append_column(
            "suspects", pa.array(candidates.values(), pa.list_(pa.binary()))
        )


def _sanitise_unflagged(
    batches: Iterator[pa.RecordBatch], screen: partial, policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    for chunk in ragged.iter_chunks(batches):
        identifiers, candidates = screen(chunk["text"])
        findings = {row_idx: (spans, {}) for row_idx, spans in identifiers.items()}
        sanitised = _redact_batch(chunk, findings, policy)
        yield sanitised.filter(~np.isin(np.arange(len(chunk)), list(candidates)))


def _sanitise_flagged(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    for chunk in ragged.iter_chunks(batches):
        rows = enumerate(zip(chunk["text"].to_pylist(), chunk["terms"].to_pylist()))
        findings = {
            row_idx: (
                find_identifiers(text),
                {t["word"]: t["disclosure"] for t in terms or ()},
            )
            for row_idx, (text, terms) in rows
        }
        yield _redact_batch(chunk, findings, policy)


def _redact_batch(
    chunk: pa.RecordBatch,
    findings: dict[int, tuple[list[Span], dict]],
    policy: SanitisationPolicy,
) -> pa.RecordBatch:
    texts = chunk["text"].to_pylist()
    spans = [[] for _ in range(len(chunk))]
    for row_idx, (identifiers, disclosures) in findings.items():
        texts[row_idx], spans[row_idx] = _redact_text(
            texts[row_idx], identifiers, disclosures, policy
        )
    columns = {
        "text": pa.array(texts, pa.string()),
        "spans": pa.array(spans, _SPANS_TYPE),
    }
    return pa.record_batch({"row": chunk["row"], **columns})


def _redact_text(
    text: str,
    identifiers: list[Span],
    disclosures: dict[bytes, float],
    policy: SanitisationPolicy,
) -> tuple[str, list[Span]]:
    identifiers = identifiers + find_adjacent_identifiers(text, identifiers)
    spans = list(identifiers)

    def redact_terms(start: int, end: int) -> str:
        def replace_term(match: re.Match) -> str:
            term = match.group()
            disclosure = disclosures.get(term.encode().lower())
            if disclosure is None:
                return term
            spans.append(Span("term", start + match.start(), start + match.end()))
            if disclosure >= policy.remove_from:
                return ""
            return (
                "[NUMBER]"
                if term.isdigit()
                else "[NAME]" if term[0].isupper() else "[WORD]"
            )

        return (
            _TERM_PATTERN.sub(replace_term, text[start:end])
            if disclosures
            else text[start:end]
        )

    parts, cursor = [], 0
    for span in sorted(identifiers, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [
                redact_terms(cursor, span.start),
                f"[{span.kind.split('_')[-1].upper()}]",
            ]
        cursor = max(cursor, span.end)
    return "".join([*parts, redact_terms(cursor, len(text))]), spans
