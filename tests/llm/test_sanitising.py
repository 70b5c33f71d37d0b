"""Tests for PII redaction. All personal data in this module is synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tastegrid.llm import sanitising
from tastegrid.llm.sanitising import PATTERN_KINDS, RedactionPolicy, sanitise
from tastegrid.llm.sieve import Sieve
from tests.llm.corpora import documents, edge_case_rows, pairs, generate_text


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_products = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(value - 9 * (value > 9) for value in luhn_products) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def test_mentions_match_reference_regexes():
    rng, seen_kinds = random.Random(5), set()
    fragments = [
        "a@b.c",
        "1.2",
        "0003.",
        "256",
        "4111 1111-1111 1111",
        "+1 (555) 010-",
        *"_@.0 éx-",
    ]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=8))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        assert RedactionPolicy().mentions(text) == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERN_KINDS)


def test_masks_mentions_in_edge_case_and_long_texts(spark):
    rows = [
        (1, "😀 ann@example.org, 192.0.2.1 or +1 (555) 010-0199."),
        (2, "+411111111117 twice"),
        (3, f"{'a' * 200_000} @ {'1' * 200_000}.1.1.1 bob@example.org"),
        *edge_case_rows(),
    ]
    result = sanitise(documents(spark, rows)).collect()
    assert pairs(result) == pairs(rows)
    by_id = {row.doc_id: row for row in result}
    assert by_id[1].sanitised_text == "😀 [email], [ip] or [phone]."
    assert [span[:3] for span in by_id[1].spans] == [
        ("email", 2, 17),
        ("ip", 19, 28),
        ("phone", 32, 49),
    ]
    assert [span.kind for span in by_id[2].spans] == ["phone", "card"] and by_id[
        2
    ].sanitised_text == "[phone] twice"
    assert [span.kind for span in by_id[3].spans] == ["email"]
    assert all(
        (row.spans, row.sanitised_text) == ([], row.text or "")
        for row in result
        if row.doc_id not in (1, 2, 3)
    )


def test_disclosing_terms_are_generalised_or_removed(spark, at_any_size):
    rows = [
        (n, f"the harbour {generate_text(n, 30)} at example org, and")
        for n in range(60)
    ]
    rows += [
        (100 + n, f"thé the Harpist of Zyxtown at ann@example.org note{n}")
        for n in range(4)
    ]
    rows += [(200, "thé of the harpist"), (201, "lone bob@example.org")]

    def sanitise_texts(policy):
        return {
            row.doc_id: row.sanitised_text
            for row in sanitise(documents(spark, rows), policy).collect()
        }

    strict = sanitise_texts(
        RedactionPolicy(
            max_disclosure=0.9, broader={"harpist": "musician", "harbour": "musician"}
        )
    )
    lenient = sanitise_texts(RedactionPolicy())
    # Four of the five texts with "harpist" contain the email address, so the term discloses 3.72 of the
    # address's 4.04 bits. Only "Zyxtown" starts with "zy", so generalising it to a prefix would not help.
    assert (
        lenient[100] == "thé the Harpist of  at [email] note0"
        and lenient[200] == "thé of the harpist"
    )
    assert (
        strict[100] == "th* the musician   at [email] note0"
        and strict[200] == "th*  the musician"
    )
    assert strict[201] == "lone [email]" and all(
        strict[doc_id] == text for doc_id, text in rows[:60]
    )


def test_redacts_disclosing_terms_regardless_of_distance_from_mention(spark):
    body = generate_text("letter", 200)
    rows = [(n, body) for n in range(20)] + [
        (100 + n, f"Zyxwell {body} ann@example.org") for n in range(3)
    ]
    texts = {
        row.doc_id: row.sanitised_text
        for row in sanitise(documents(spark, rows)).collect()
    }
    assert texts == dict(rows) | {100 + n: f" {body} [email]" for n in range(3)}


@pytest.mark.parametrize(
    "policy", [RedactionPolicy(), RedactionPolicy(max_disclosure=0.7, min_support=3)]
)
def test_disclosing_terms_match_brute_force_document_level_pmi(
    spark, at_any_size, policy
):
    rng, rows = random.Random(3), []
    for doc_id in range(300):
        person_ids = rng.sample(range(40), rng.choice([0, 0, 1, 2]))
        names = [
            f"name{n}"
            for n in range(40)
            if rng.random() < (0.8 if n in person_ids else 0.004)
        ]
        body = rng.choices(generate_text("common", 400).split(), k=40)
        rows.append(
            (
                doc_id,
                " ".join(
                    [*names, *body, *(f"user{n}@example.org" for n in person_ids)]
                ),
            )
        )
    rows += rows[:20]

    entities = [set(re.findall(r"\S+@\S+", text)) for _, text in rows]
    terms = [set(re.findall(r"\w+", text)) for _, text in rows]
    entity_counts, term_counts = (
        Counter(value for doc_set in sets for value in doc_set)
        for sets in (entities, terms)
    )
    disclosing_terms = set()
    for (entity, term), n_cooccurrences in Counter(
        pair for doc_sets in zip(entities, terms) for pair in product(*doc_sets)
    ).items():
        information_content = math.log2(len(rows) / entity_counts[entity])
        pmi = information_content + math.log2(n_cooccurrences / term_counts[term])
        if (
            n_cooccurrences >= policy.min_support
            and pmi >= policy.max_disclosure * information_content
        ):
            disclosing_terms.add(term)

    result = sanitise(documents(spark, rows), policy).collect()
    assert (
        pairs(result) == pairs(rows)
        and 5 < sum(term.startswith("name") for term in disclosing_terms) < 40
    )
    for row in result:
        redacted_terms = [
            row.text[span.start : span.end] for span in row.spans if span.kind == "term"
        ]
        assert redacted_terms == [
            word for word in row.text.split() if word in disclosing_terms
        ]


def test_extracts_all_mentions_and_distinct_terms_from_address_list():
    address_list = " ".join(
        f"user{n}@example.org {generate_text(n, n % 50)} 192.0.2.{n % 3}"
        for n in range(300)
    )
    texts = [address_list, None, "192.0.2.1", "nobody"]
    expected = []
    for key_id, text in enumerate(texts):
        if mentions := {
            start: text[start:end]
            for _, start, end in RedactionPolicy().mentions(text or "")
        }:
            terms = {
                term
                for word in re.findall(r"\w+", text)
                for term in (word, f"{word:.2}*")
            }
            expected.append(
                (key_id, sorted(mentions), len(set(mentions.values())), len(terms))
            )

    batch = pa.record_batch({"key_id": range(4), "key_hash": range(4), "text": texts})
    actual = [
        (
            row["key_id"],
            sorted(span["start"] for span in row["spans"]),
            len(row["entities"]),
            len(row["terms"]),
        )
        for row in pa.record_batch(
            sanitising._extract_mentions_and_terms(batch, RedactionPolicy())
        ).to_pylist()
    ]
    assert actual == expected


def test_entities_in_duplicate_address_lists_collapse_to_one_entity(spark):
    rows = [(0, 7, list(range(500))), (1, 7, list(range(500))), (2, 8, [499, 500])]
    mentions_df = spark.createDataFrame(
        rows, "key_id bigint, key_hash bigint, entities array<bigint>"
    )
    result = (
        sanitising._find_frequent_entities(mentions_df, RedactionPolicy())
        .select("entity", "n_entity", "key_id")
        .collect()
    )
    assert sorted(result) == [
        (0, 2, 0),
        (0, 2, 1),
        (499, 3, 0),
        (499, 3, 1),
        (499, 3, 2),
    ]


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    rows = [
        (n, f"the harbour {generate_text(n, 30)} at example org, and")
        for n in range(20)
    ]
    docs = documents(
        spark,
        rows
        + [
            (100 + n, f"the Zyxtown harbour at ann@example.org note{n}")
            for n in range(4)
        ],
    )
    monkeypatch.setattr(Sieve, "of", staticmethod(lambda *_: Sieve(np.full(1, -1))))
    texts = {row.doc_id: row.sanitised_text for row in sanitise(docs).collect()}
    assert texts == dict(rows) | {
        100 + n: f"the  harbour at [email] note{n}" for n in range(4)
    }


def test_configured_entities_are_protected_like_detected_entities(spark):
    rows = [
        (1, "takes zorbamil for Blue Fever"),
        (2, "blue fever needs zorbamil"),
        (3, "blue zoo fever takes for"),
    ]
    result = (
        sanitise(documents(spark, rows), RedactionPolicy(protected=["blue fever"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised_text for row in result] == [
        "takes zo* for [name]",
        "[name] needs zo*",
        rows[2][1],
    ]
