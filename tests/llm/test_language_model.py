"""Test the HMM algorithms against path enumeration and the scores against reference counts."""

import zlib
from collections import Counter
from itertools import pairwise, product
from math import log10, prod

import numpy as np
import pyarrow.parquet as pq
import pytest

from sectorcast.llm import hmm, language_model, ragged
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows

SEQUENCES = [[0, 1, 2, 3, 1], [2], [3, 3, 0], [1, 0, 0, 2, 2, 1]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), ragged.lengths_to_bounds(
    list(map(len, SEQUENCES))
)


@pytest.fixture
def chain():
    rng = np.random.default_rng(3)
    return hmm.reestimate(
        hmm.HiddenMarkovModel.from_stacked(rng.exponential(9, (2 + 3 + 4, 3)))
    )


def paths(chain, symbols, entry=0):
    for path in product(range(3), repeat=len(symbols)):
        transition_prob = prod(
            chain.transition[state_pair] for state_pair in pairwise(path)
        )
        yield path, chain.entry[entry, path[0]] * transition_prob * prod(
            chain.emission[symbols, path]
        )


def test_forward_algorithm_matches_sum_over_all_paths(chain):
    expected = [
        log10(sum(p for _, p in paths(chain, symbols))) for symbols in SEQUENCES
    ]
    assert hmm.compute_log10_likelihoods(chain, *FLAT_SEQUENCES) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("segment", [4, 100])
def test_expected_counts_match_posterior_weighted_paths(chain, segment):
    expected = hmm.HiddenMarkovModel.from_stacked(np.zeros((9, 3)))
    for sequence in SEQUENCES:
        for start in range(0, len(sequence), segment):
            symbols = sequence[start : start + segment]
            entry = int(start > 0)
            path_probs = dict(paths(chain, symbols, entry))
            for path, probability in path_probs.items():
                posterior = probability / sum(path_probs.values())
                expected.entry[entry, path[0]] += posterior
                np.add.at(
                    expected.transition, (list(path[:-1]), list(path[1:])), posterior
                )
                np.add.at(expected.emission, (symbols, list(path)), posterior)
    counts = hmm.compute_expected_counts(chain, *FLAT_SEQUENCES, segment)
    assert counts.stacked() == pytest.approx(expected.stacked(), rel=1e-4)


def test_viterbi_finds_most_likely_path(chain):
    for symbols in SEQUENCES:
        log_probs = map(
            np.log, (chain.entry[0], chain.transition, chain.emission[symbols])
        )
        assert (
            tuple(hmm.viterbi_decode(*log_probs))
            == max(paths(chain, symbols), key=lambda p: p[1])[0]
        )


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(rows, train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            log10((c + 1) / total) for c in token_counts
        )


def build_emission_table(model, train_texts):
    """Map each word to its per-state emission probabilities.

    An integer key stands for the unknown word of that word class.
    """
    counts = Counter(token for text in train_texts for token in tokenize(text)[:-1])
    symbol_words = model.lexicon.words[: model.lexicon.own].to_pylist()
    n_classes = len(model.lexicon.class_totals)
    emissions = dict(zip([None, *symbol_words], model.chain.emission[n_classes:]))
    class_members = {
        w: (language_model.word_class(w), counts[w] + 1)
        for w in counts.keys() - symbol_words
    }
    class_members |= {class_id: (class_id, 1) for class_id in range(n_classes)}
    class_totals = np.bincount(*zip(*class_members.values()))
    return emissions | {
        w: model.chain.emission[c] * n / class_totals[c]
        for w, (c, n) in class_members.items()
    }


def reference_forward_score(model, emissions, text):
    state_probs = model.chain.entry[0]
    log_likelihood = 0.0
    for token in tokenize(text):
        joint = (
            state_probs
            * emissions[
                token if token in emissions else language_model.word_class(token)
            ]
        )
        log_likelihood += log10(joint.sum())
        state_probs = joint / joint.sum() @ model.chain.transition
    return log_likelihood


def test_scores_match_reference_including_joined_tail_words(spark):
    rows = with_edge_case_rows([generate_prose(seed, 80) for seed in range(30)])
    train_texts = [text for _, text in rows[5:]]
    model = language_model.train_language_model(
        documents(spark, rows[5:]),
        states=3,
        iterations=2,
        own_symbols=40,
        listed_words=150,
    )
    emissions = build_emission_table(model, train_texts)
    assert 0 < model.lexicon.own < len(model.lexicon.words) <= 150 < model.n_distinct
    assert sum(emissions.values()) == pytest.approx(np.ones(3))

    rows.append((99, "never seen never before"))
    expected = [
        (*baseline, reference_forward_score(model, emissions, text))
        for baseline, (_, text) in zip(
            reference_unigram_scores(rows, train_texts), rows
        )
    ]
    assert_same_rows(
        language_model.score_documents(documents(spark, rows), model), expected
    )


def test_frequent_long_word_is_excluded_from_join(spark):
    footer = "x://made-up.example/" + "terms/" * 20
    docs_df = documents(
        spark, [f"{generate_prose(seed, 20)} {footer}" for seed in range(30)]
    )
    model = language_model.train_language_model(
        docs_df, iterations=0, own_symbols=5, listed_words=9
    )
    lexicon_words = model.lexicon.words.to_pylist()
    # The 140-byte footer takes three of the nine lexicon slots.
    assert footer.encode() in lexicon_words and len(lexicon_words) <= 7


def test_handles_empty_tables(spark):
    model = language_model.train_language_model(documents(spark, []), iterations=1)
    assert language_model.score_documents(documents(spark, []), model).isEmpty()
    (row,) = language_model.score_documents(documents(spark, ["a b"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -20 < row.score < 0


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    train_texts = [text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 7 != 2]
    result = language_model.run_language_model_scores(spark, sample_dir).toArrow()
    baseline_scores = result.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_same_rows(baseline_scores, list(reference_unigram_scores(rows, train_texts)))
    held_out = result.filter(result["held_out"]).to_pandas()
    assert len(held_out) == len(rows) - len(train_texts)
    assert set(held_out.train_tokens) == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.25
