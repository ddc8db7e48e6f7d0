"""Tests for detecting and redacting PII and the terms that disclose it. All addresses and numbers are synthetic."""

import math
import random
import re
from hashlib import sha256
from operator import itemgetter

import pytest

from evenkeel.llm import queries
from evenkeel.llm.pii import PII_KIND_NAMES, DisclosurePolicy, sanitise
from tests.llm.support import EDGE_CASE_ROWS, documents, stored_rows
from tests.support import assert_same_rows, frame, collect_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sanitised(spark, texts, **options):
    sanitised_df = sanitise(documents(spark, enumerate(texts)), **options)
    return [
        text
        for _, text in sorted(collect_rows(sanitised_df.select("doc_id", "sanitised")))
    ]


def test_pii_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1 (555) 010-0199",
        "10.0.0.1",
        "256",
        "0007",
        "255",
        "😀",
        "é\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "1.2.3",
        "+4111111111111103",
    ]
    rows = [
        *enumerate(
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)
        ),
        *EDGE_CASE_ROWS,
    ]
    rows += [(None, "x@example.org"), *[(7, "again x@example.org")] * 2]
    spans_df = sanitise(
        documents(spark, rows), DisclosurePolicy(min_texts=10_000)
    ).select("doc_id", "spans")
    actual = [
        (doc_id, [*map(itemgetter("kind", "start", "end"), spans)])
        for doc_id, spans in collect_rows(spans_df)
    ]
    assert_same_rows(
        actual, [(doc_id, reference_pii_spans(text)) for doc_id, text in rows]
    )


def test_handles_overlapping_spans_long_inputs_and_many_matches(spark):
    long_non_matches = ["a" * 300_000 + " @", "1 " * 200_000, "9" * 300_000 + ".1.1.1"]
    texts = [
        None,
        "",
        "😀 a@10.0.0.1.org!",
        "+30569309025904 x",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
        *long_non_matches,
    ]
    assert sanitised(spark, texts) == [
        "",
        "",
        "😀 [email]!",
        "[phone] x",
        "[email]",
        "é [email] " * 20_000,
        *long_non_matches,
    ]


@pytest.mark.parametrize("plans", ["spark", "large_data_plans"])
def test_removes_or_generalises_terms_by_disclosure_score(spark, request, plans):
    request.getfixturevalue(plans)
    # Four of 100 texts contain the email address. "Quorna" always co-occurs with it, "oboist" does so in four of
    # its five texts, and "the" carries no information.
    pii_texts = [
        f"Ask Quorna, the oboist, at Q@example.org on day{day}. quorna knows{day}."
        for day in range(3)
    ]
    pii_texts.append("the oboist quorna: q@example.org")
    clean_texts = ["the oboist plays"] + ["Ask the man at the desk on duty"] * 95
    expected = [
        f"Ask , the [email-related], at [email] on day{day}.  knows{day}."
        for day in range(3)
    ]
    assert sanitised(spark, pii_texts + clean_texts) == [
        *expected,
        "the [email-related] : [email]",
        *clean_texts,
    ]


def test_redacts_names_and_generalises_terms_with_taxonomy(spark):
    pii_texts = [f"Dr. Émil Vash plays the Oboe, take{i}" for i in range(4)]
    clean_texts = ["an oboe", "Dr. Émil Vashti"] + ["who plays the drum"] * 94
    taxonomy_df = frame(
        spark,
        [("OBOE", "instrument"), ("drum", "instrument")],
        "term string, broader string",
    )
    actual = sanitised(
        spark,
        pii_texts + clean_texts,
        names=["dr. émil vash", ""],
        taxonomy=taxonomy_df,
    )
    assert (
        actual
        == [f"[name] plays the instrument, take{i}" for i in range(4)] + clean_texts
    )


def test_duplicate_texts_count_once_towards_min_texts(spark):
    actual = sanitised(spark, ["rare c@example.org"] * 5 + ["other"] * 50)
    assert actual == ["rare [email]"] * 5 + ["other"] * 50


def test_two_distinct_texts_satisfy_min_texts(spark):
    texts = [
        "Quorna: q@example.org",
        "q@example.org (Quorna)",
        "once o@example.org",
    ] + ["other"] * 50
    assert (
        sanitised(spark, texts)
        == [": [email]", "[email] ()", "once [email]"] + ["other"] * 50
    )


def test_counts_cooccurrence_anywhere_in_document(spark):
    intervening_pii_cases = {
        f"Quorna Vash, 10.0.0.{i}, q@example.org": " , [ip], [email]" for i in range(5)
    }
    distant_cases = {
        f"remote{' ' * gap}d@example.org": f"{' ' * gap}[email]"
        for gap in (201, 202, 203, 204, 50_000)
    }
    term_in_email_cases = {
        f"Tilvo tilvo@example.org{'!' * n}": f" [email]{'!' * n}" for n in range(3)
    }
    term_in_email_cases |= {
        f"tilvo@example.org{'?' * n}": f"[email]{'?' * n}" for n in range(5)
    }
    cases = intervening_pii_cases | distant_cases | term_in_email_cases
    clean_texts = ["other"] * 50
    assert sanitised(spark, [*cases, *clean_texts]) == [*cases.values(), *clean_texts]


@pytest.mark.usefixtures("large_data_plans")
def test_disclosures_match_all_pairs_reference(spark):
    rng = random.Random(1)
    policy = DisclosurePolicy(generalise_at=0.7)
    people = [
        [
            f"a{n}@x.example",
            f"b{n}@x.example c{n}@x.example",
            f"name{n}",
            f"job{n // 2}",
        ]
        for n in range(40)
    ]
    samples = (rng.sample(people, rng.randint(1, 4)) for _ in range(100))
    texts = [
        " ".join(
            [
                "the",
                *(word for person in sample for word in person if rng.random() < 0.7),
            ]
        )
        for sample in samples
    ]
    texts += texts[:10] + ["the end"] * 100
    inverted_index = {
        word: {doc_id for doc_id, text in enumerate(texts) if word in text.split()}
        for word in " ".join(texts).split()
    }

    def score_disclosure(term, entity):
        shared_doc_ids = inverted_index[term] & inverted_index[entity]
        if len({texts[doc_id] for doc_id in shared_doc_ids}) < policy.min_texts:
            return 0
        return 1 - math.log(len(inverted_index[term]) / len(shared_doc_ids)) / math.log(
            len(texts) / len(inverted_index[entity])
        )

    def sanitise_word(word, text):
        max_score = max(
            (
                score_disclosure(word, entity)
                for entity in text.split()
                if "@" in entity
            ),
            default=0,
        )
        if "@" in word:
            return "[email]"
        return (
            ""
            if max_score >= policy.remove_at
            else "[email-related]" if max_score >= policy.generalise_at else word
        )

    expected = [[sanitise_word(word, text) for word in text.split()] for text in texts]
    assert {"", "[email-related]"} < {word for words in expected for word in words}
    assert sanitised(spark, texts, policy=policy) == [*map(" ".join, expected)]


def test_personal_data_query_matches_reference(spark, data_dir):
    def build_report(text):
        spans = reference_pii_spans(text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        return (
            *(sum(span[0] == kind for span in spans) for kind in PII_KIND_NAMES),
            sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )

    actual = [
        (
            *row,
            ",".join(span for span in spans.split(",") if not span.startswith("term:")),
        )
        for *row, spans in collect_rows(queries.personal_data(spark, data_dir))
    ]
    assert_same_rows(
        actual,
        [
            (row[0], *build_report(row[1]))
            for row in stored_rows(data_dir, "documents", "doc_id", "text")
        ],
    )
