"""Test PII detection against reference regexes and disclosure scoring on a hand-built corpus.

All names, addresses and numbers here are synthetic.
"""

import hashlib
import re
from collections import Counter, defaultdict
from math import log

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorcast.llm import sanitising
from sectorcast.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    normalize_identifier,
    find_identifiers,
)
from tests.llm.corpora import documents, generate_prose, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"aé1 .-+@(_", "a.b", "x@y.z", "255", "256", "0001", "1.2.3.", "+44 20"]
FRAGMENTS += ["4111", "1111 ", "4111 1111 1111 1111"]


def reference_pii_spans(text):
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.findall("[0-9]", match.group())[::-1]
            luhn_sum = sum(
                sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match.group().split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@settings(deadline=None, derandomize=True, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    expected = list(reference_pii_spans(text))
    assert find_identifiers(text) == expected
    assert re.search(PREFILTER_PATTERN, text) or not expected


@pytest.mark.parametrize("unit", ["a", "7", "7 ", "a@", "+1(", "@a.b "])
def test_long_repetitive_input_has_no_identifiers(unit):
    assert find_identifiers(unit * 200_000) == []


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of terms that co-occur with identifiers.

    "Quillon" always co-occurs with one email address and "Brindle" usually does. "Copied"
    appears only in one duplicated passage.
    """
    mention = "Quillon of Brindle at Ann@Example.org"
    texts = [
        f"{generate_prose(seed, 9)} {mention} {generate_prose(seed + 5, 9)}"
        for seed in (1, 2, 3)
    ]
    texts.append(
        f"\N{CYCLONE} QUILLON, brindle: ann@example.org {generate_prose(4, 30)} Quillon"
    )
    texts.append(f"Brindle {generate_prose(5, 30)}")
    texts += ["Copied from 10.0.0.1"] * 5
    return with_edge_case_rows(
        texts + [generate_prose(seed, 400) for seed in range(10, 60)]
    )


def test_disclosure_is_mutual_information_over_information_content(spark, corpus):
    terms_df = sanitising.find_revealing_terms(documents(spark, corpus))
    # The first row is duplicated, so five documents contain the address and six contain Brindle.
    information_content = log(len(corpus) / 5)
    expected = {
        b"quillon": 1.0,
        b"of": 1.0,
        b"at": 1.0,
        b"brindle": 1 + log(5 / 6) / information_content,
    }
    assert dict(collect_rows(terms_df)) == pytest.approx(expected)


@pytest.mark.parametrize("everywhere", [False, True])
def test_redacts_revealing_terms_and_preserves_clean_documents(
    spark, corpus, everywhere
):
    result_df = sanitising.sanitise(
        documents(spark, corpus), sanitising.SanitisationPolicy(everywhere=everywhere)
    )
    rows = collect_rows(result_df.select("row.doc_id", "text", "spans"))
    redacted = {doc_id: (text, spans) for doc_id, text, spans in rows if spans}
    text, spans = redacted[3]
    assert text == f"\N{CYCLONE} , [WORD]: [EMAIL] {generate_prose(4, 30)} "
    assert [(s["kind"], corpus[3][1][s["start"] : s["end"]]) for s in spans] == [
        ("email", "ann@example.org"),
        *[("term", term) for term in ("QUILLON", "brindle", "Quillon")],
    ]
    assert redacted[5][0] == "Copied from [IP]"
    assert set(redacted) == set(range(10)) - (set() if everywhere else {4})
    assert not everywhere or redacted[4][0] == f"[NAME] {generate_prose(5, 30)}"
    assert len(rows) == len(corpus) and all(
        row[:2] in corpus for row in rows if not row[2]
    )


def test_redacts_revealing_term_in_document_without_identifiers(spark, corpus):
    result_df = sanitising.sanitise_documents(documents(spark, corpus))
    assert collect_rows(result_df.filter("doc_id = 4").select("text")) == [
        (f"[NAME] {generate_prose(5, 30)}",)
    ]


def get_revealing_terms(spark, texts, others=400):
    """Return revealing terms and their scores for ``texts`` plus ``others`` background texts."""
    background_texts = [
        f"Dear all, note {n % 20} is here. Regards{'!' * n}" for n in range(others)
    ]
    return dict(
        collect_rows(
            sanitising.find_revealing_terms(documents(spark, texts + background_texts))
        )
    )


def test_detects_rare_names_and_names_in_repeated_signatures(spark):
    texts = ["Regards Onslet a@example.org", *["Regards Copwell b@example.org"] * 30]
    texts += [f"Note {n}. Regards Twyfor c@example.org" for n in range(2)]
    texts += [
        f"Note {n} {'is here ' * 5} Regards Signam d@example.org" for n in range(20)
    ]
    names = [b"onslet", b"copwell", b"twyfor", b"signam"]
    assert get_revealing_terms(spark, texts) == dict.fromkeys(names, 1.0)


def test_same_cooccurrence_rate_is_revealing_only_with_enough_evidence(spark):
    texts = ["Seldom a@example.org", "Seldom here"]
    texts += [
        f"Often {n} {suffix}" for n in range(6) for suffix in ("b@example.org", "here")
    ]
    assert set(get_revealing_terms(spark, texts, others=600)) == {b"often"}


def test_detects_names_regardless_of_distance_from_identifier(spark):
    body = "note is here " * 50
    texts = [f"Dear Farlow, {n} {body} a@example.org" for n in range(4)]
    texts += [f"Dear Mixley, {n} {body * (n % 2)} b@example.org" for n in range(6)]
    texts += [
        f"Dear {'all' if n else 'Inwick'}, {n} {body} inwick@example.org"
        for n in range(9)
    ]
    texts.append(f"Happenstance {body} c@example.org")
    assert get_revealing_terms(spark, texts) == dict.fromkeys(
        [b"farlow", b"mixley", b"inwick"], 1.0
    )


def test_pruned_scoring_matches_brute_force(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")["text"]
        .fill_null("")
        .to_pylist()
    )
    texts += [
        " ".join(f"Name{n} box{n}@example.org" for n in range(size))
        for size in (5, 40, 40)
    ]

    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())

    def iter_word_distances(text):
        spans, masked = find_identifiers(text), list(text)
        for _, start, end in spans:
            masked[start:end] = " " * (end - start)
        span_positions = [
            len(tokenize("".join(masked[: span.start]))) - 0.5 for span in spans
        ]
        for position, word in enumerate(tokenize("".join(masked))):
            yield word, min(
                abs(position - span_position) + 0.5 for span_position in span_positions
            )

    def count_doc_freqs(docs):
        return Counter(word for text in docs for word in set(tokenize(text)))

    doc_freqs = count_doc_freqs(texts)
    texts_by_entity = defaultdict(list)
    expected = {}
    for text in texts:
        for entity in {
            normalize_identifier(text, span) for span in find_identifiers(text)
        }:
            texts_by_entity[entity].append(text)
    for entity_texts in texts_by_entity.values():
        joint_counts = count_doc_freqs(entity_texts)
        distinct_counts = count_doc_freqs(set(entity_texts))
        prior = len(set(entity_texts)) / len(texts)
        for word, distance in (
            occurrence
            for text in entity_texts
            for occurrence in iter_word_distances(text)
        ):
            cooccurrence_rate = joint_counts[word] / doc_freqs[word]
            evidence = distinct_counts[word] - 1 + 1 / distance
            observed_score = 1 - log(cooccurrence_rate) / log(
                len(entity_texts) / len(texts)
            )
            smoothed_rate = (evidence + 2 * prior) / (evidence / cooccurrence_rate + 2)
            if min(observed_score, 1 - log(smoothed_rate) / log(prior)) >= 0.8:
                expected[word] = max(observed_score, expected.get(word, 0))
    terms_df = sanitising.find_revealing_terms(documents(spark, texts))
    assert b"name39" in expected and dict(collect_rows(terms_df)) == pytest.approx(
        expected
    )


def test_preserves_schema_and_merges_overlapping_identifiers(spark):
    texts = ["to 4111111111111111@example.org or +44 20 7946 0000!", "clean", None]
    texts.append("10.0.0.1 4111111111111111")
    docs_df = documents(spark, texts).selectExpr("99L AS n_chars", "*", "1 AS `a.b`")
    result_df = sanitising.sanitise_documents(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df.drop("text", "n_chars"), docs_df.drop("text", "n_chars"))
    expected = [
        ("to [EMAIL] or [PHONE]!", 22),
        ("clean", 99),
        (None, 99),
        ("[IP] [CARD]", 11),
    ]
    assert_same_rows(result_df.select("text", "n_chars"), expected)
    assert sanitising.sanitise_documents(docs_df.limit(0)).isEmpty()


def test_handles_invalid_utf8(spark):
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, concat(string(X'FF'), ' a@b.c') AS text, now() AS at"
    )
    assert collect_rows(sanitising.sanitise_documents(docs_df).select("text")) == [
        ("\ufffd [EMAIL]",)
    ]


def test_job_matches_reference_regexes(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    rows_by_id = {
        row.doc_id: row
        for row in sanitising.run_personal_data(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(table)
    for doc_id, text in collect_rows(table):
        spans, row = list(reference_pii_spans(text)), rows_by_id[doc_id]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(spans)
