"""Tests for PII detection and sanitisation. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

from papertrends.llm import personal_data, queries
from papertrends.llm.personal_data import SanitisationPolicy
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    force_large_input_paths,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    expected_span_report,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(w, 10)) for w in weighted) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.-+ ()😀é\n",
    "a",
    "b@c.de",
    "1.2",
    "0255.",
    "256",
    "4111111111111111",
    "4111 1111 1117",
    "+1 (555) 010-0199",
    "10.0.0.1",
    "99999999999.",
    "+4",
]


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_regex_reference(spark, tmp_path):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=14)) for seed in range(400)
    ]
    texts += ["a@b.c_d@e.f", " ".join(f"😀u{i}@x.org" for i in range(3_000))]
    documents = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    long_runs = [(-1, "a" * 300_000 + "@"), (-2, "1 " * 100_000), (-3, "7" * 200_000)]
    corpus_dir = write_corpus(tmp_path, documents=documents + long_runs)
    rows = queries.personal_data_spans(spark, corpus_dir).collect()
    expected = [
        expected_span_report(doc_id, reference_pii_spans(text), list(RULES))
        for doc_id, text in documents
    ]
    expected += [
        expected_span_report(doc_id, [], list(RULES)) for doc_id, _ in long_runs
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    spans_by_doc = {row.doc_id: set(row.spans.split(",")) for row in rows}
    for doc_id, text in enumerate(texts):
        assert {
            ":".join(map(str, span)) for span in reference_pii_spans(text)
        } <= spans_by_doc[doc_id]


def test_terms_that_reveal_an_entity_are_generalised_or_removed(spark, monkeypatch):
    force_large_input_paths(monkeypatch)
    background_docs = [
        (doc_id, "write to the harbour office at the Quay")
        for doc_id in range(100, 140)
    ]
    pii_docs = [
        (
            1,
            "write to Zyxley Harwick at zh@mail.example"
            + " the office" * 20
            + " ZYXLEY",
        ),
        (2, "\ufeffHarwick Zyxley: ZH@mail.example, the Quay"),
        (3, "Onceler at once@mail.example"),
        (3, "Onceler at once@mail.example"),
        (4, "+4111 1111 1117"),
    ]
    documents_df = make_df_with_colliding_columns(
        spark,
        pii_docs + background_docs + EDGE_CASE_DOCUMENTS,
        "spans",
        "sanitised_text",
    )
    rows = personal_data.sanitise(documents_df).collect()
    assert_extra_columns_preserved(rows)
    expected = [
        (1, "write to [REMOVED] Har* at [EMAIL]" + " the office" * 20 + " [REMOVED]"),
        (2, "\ufeffHar* [REMOVED]: [EMAIL], the Quay"),
        (3, "Onceler at [EMAIL]"),
        (3, "Onceler at [EMAIL]"),
        (4, "[PHONE]"),
    ]
    assert_same_rows(
        [(r.doc_id, r.sanitised_text) for r in rows],
        expected + background_docs + EDGE_CASE_DOCUMENTS,
    )
    kinds = {row.doc_id: [span.kind for span in row.spans] for row in rows}
    assert (kinds[2], kinds[4]) == (
        ["generalised", "removed", "email"],
        ["phone", "card"],
    )


def test_revealing_term_is_removed_regardless_of_position(spark):
    body = " the office" * 30
    templates = [
        (1, "Zyxley" + body + " {mail}"),
        (2, "{mail}" + body + " Zyxley"),
        (3, "Zyxley {ip} {mail}"),
        (4, "the Zyxley {mail}"),
    ]
    background_docs = [(doc_id, body) for doc_id in range(100, 140)]
    pii_docs = [
        (doc_id, text.format(mail="zh@mail.example", ip="10.0.0.1"))
        for doc_id, text in templates
    ]
    rows = personal_data.sanitise(
        make_df(spark, pii_docs + background_docs, DOCUMENT_SCHEMA)
    ).collect()
    expected = [
        (doc_id, text.format(mail="[EMAIL]", ip="[IP]").replace("Zyxley", "[REMOVED]"))
        for doc_id, text in templates
    ]
    assert_same_rows(
        [(row.doc_id, row.sanitised_text) for row in rows], expected + background_docs
    )


def reference_revealing_words(texts, policy):
    """Yield each text with its words that reveal an email address.

    Assumes that words and addresses are separated by whitespace.
    """
    words = {text: set(text.split()) for text in texts}
    doc_freq = Counter(word for text in texts for word in words[text])
    for text, tokens in words.items():
        revealing_words = set()
        for entity, term in (
            (e, t) for e in tokens for t in tokens if "@" in e and "@" not in t
        ):
            cooccurrences = [other for other in texts if {entity, term} <= words[other]]
            information = math.log(len(texts) / doc_freq[entity])
            pmi = information + math.log(len(cooccurrences) / doc_freq[term])
            if (
                len(set(cooccurrences)) >= policy.min_texts
                and pmi >= policy.max_disclosure * information
            ):
                revealing_words.add(term)
        yield text, revealing_words


def collect_sanitised_words(spark, texts, policy):
    sanitised_df = personal_data.sanitise(
        make_df(spark, enumerate(texts), DOCUMENT_SCHEMA), policy
    )
    return {
        text: {text[span.start : span.end] for span in spans if span.kind != "email"}
        for text, spans in collect_tuples(sanitised_df, "text", "spans")
    }


def test_disclosure_matches_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "TERMS_PER_TILE", 4)
    rng = random.Random(1)
    policy = SanitisationPolicy(max_disclosure=0.7)
    people = [
        [f"u{n}@x.example", *(f"w{n + offset}" for offset in range(3))]
        for n in range(0, 120, 2)
    ]
    lines = (sum(rng.sample(people, rng.randint(1, 4)), []) for _ in range(90))
    texts = [" ".join(word for word in line if rng.random() < 0.8) for line in lines]
    expected = dict(reference_revealing_words(texts + texts[:9], policy))
    assert collect_sanitised_words(spark, texts + texts[:9], policy) == expected
    assert (
        50 < sum(map(len, expected.values())) < 0.8 * sum(t.count("w") for t in texts)
    )


def test_large_contact_list_scales_linearly_and_threshold_is_inclusive(
    spark, monkeypatch
):
    original_fn = personal_data._meetings
    row_counts = []

    def record_row_count(*args):
        cooccurrences_df = original_fn(*args)
        row_counts.append(cooccurrences_df.count())
        return cooccurrences_df

    monkeypatch.setattr(personal_data, "_meetings", record_row_count)
    lines = [f"name{number} u{number}@x.example" for number in range(20_000)]
    sanitised_words = collect_sanitised_words(
        spark, [*lines, "\n".join(lines)], SanitisationPolicy(max_disclosure=1.0)
    )
    assert all(
        words == set(text.split()[::2]) for text, words in sanitised_words.items()
    )
    assert row_counts == [4 * len(lines)]


def test_empty_input_returns_no_rows(spark):
    assert personal_data.sanitise(make_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
