"""PII redaction, including terms that disclose PII (information-theoretic sanitisation; Sánchez and Batet 2016).

Regexes detect mentions of *entities*, such as an email address or card number. An entity mentioned in a fraction p(c)
of documents has an information content of -log p(c) bits. A term discloses log(p(c, t) / (p(c) p(t))) of those bits,
the pointwise mutual information (PMI), where p(c, t) is the fraction of documents containing both at any distance.
A term that reaches the disclosure threshold is generalised, or removed if its generalised form also reaches it.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import flatten_lists, list_parent_indices, to_lists
from tastegrid.llm import spans
from tastegrid.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_results,
    select_with_row_key,
    take_row_keys,
    map_chunks,
    apply_chunked_udf,
    iter_text_chunks,
    with_struct_fields,
)
from tastegrid.llm.sieve import Sieve
from tastegrid.llm.words import (
    ALPHANUMERIC,
    Words,
    mix,
    truncate_hashes,
    count_hashes_per_row,
)
from tastegrid.operators.joins import join_dimensions
from tastegrid.sources.workspace import materialize

PATTERN_KINDS = ("email", "ip", "card", "phone")
# `name` marks a mention of an entity in the policy's protected list; `term` marks a word that discloses an entity.
KINDS = (*PATTERN_KINDS, "name", "term")

# A match is valid only if its capture group matched. An optional group lets a failed attempt consume the characters it
# scanned, so the regex engine does not retry from each of them.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_SPAN_SCHEMA = "struct<kind: string, start: int, end: int, replacement: string>"
_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "replacement": pa.string(),
    }
)
_STEM_LENGTH = 2
# A task flushes its partial term counts once it has buffered more than this many distinct terms.
_MAX_BUFFERED_TERMS = 1 << 18


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration of the protected entities and disclosure thresholds.

    A term discloses an entity if their PMI is at least `max_disclosure` times the entity's information content and they
    co-occur in at least `min_support` documents. `protected` lists additional entities, such as names or diagnoses.
    `broader` maps lowercase words to more general terms; any other word generalises to its first two characters. The
    policy is serialised with every task, so both should stay about the size of a word list.
    """

    max_disclosure: float = 0.99
    min_support: int = 2
    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def _patterns(self) -> dict[str, re.Pattern]:
        names = "|".join(
            map(re.escape, sorted(filter(None, self.protected), key=len, reverse=True))
        )
        return _PATTERNS | (
            {"name": re.compile(rf"(?<!\w)({names})(?!\w)", re.IGNORECASE)}
            if names
            else {}
        )

    def mentions(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each entity mention, using the leftmost non-overlapping matches per kind."""
        patterns = {
            kind: pattern
            for kind, pattern in self._patterns.items()
            if kind != "email" or "@" in text
        }
        matches = (
            (kind, match)
            for kind, pattern in patterns.items()
            for match in pattern.finditer(text)
        )
        return [
            (kind, *match.span())
            for kind, match in matches
            if match[1] and _is_valid_mention(kind, match[0])
        ]

    def generalised(self, terms: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each term's generalised form and its hash, which differs from that of the same word as a plain term."""
        encoded = pc.dictionary_encode(terms.cast(pa.string()))
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(encoded.dictionary, 0, _STEM_LENGTH), "*", ""
        )
        lookup_indices = pc.index_in(
            encoded.dictionary, pa.array(list(self.broader), pa.string())
        )
        forms = pc.coalesce(
            pa.array(list(self.broader.values()), pa.string()).take(lookup_indices),
            stems,
        ).dictionary_encode()
        hashes = np.array(
            [
                xxhash.xxh3_64_intdigest(form.encode())
                for form in forms.dictionary.to_pylist()
            ],
            np.uint64,
        )
        codes = np.asarray(forms.indices)[np.asarray(encoded.indices)]
        return forms.dictionary.take(codes), truncate_hashes(mix(hashes))[codes]


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add `sanitised_text` and `spans` (`kind`, `start`, `end`, `replacement`; sorted by start, then kind) to each row.

    Mentions are replaced with a placeholder for their kind, such as `[email]`. Disclosing terms are replaced everywhere,
    even in texts that mention no entity. Terms are alphanumeric tokens with A-Z lowercased. Counts cover all terms of
    all documents; a term is pruned only when an exact bound shows that it cannot disclose an entity.

    Null text is treated as empty, giving no spans and an empty result. Overlapping spans are all reported and fully
    masked. Duplicate rows count as separate documents. Null ids and other columns are preserved, and empty input
    produces empty output.
    """
    schema = f"{ROW_KEY_SCHEMA}, spans array<{_SPAN_SCHEMA}>, entities array<bigint>, terms array<bigint>"
    doc_mentions = materialize(
        map_chunks(
            select_with_row_key(docs),
            partial(_extract_mentions_and_terms, policy=policy),
            schema,
        )
    )
    entities = materialize(_find_frequent_entities(doc_mentions, policy))
    doc_terms = materialize(
        doc_mentions.select(*ROW_KEY, "terms").join(
            entities.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi"
        )
    )
    frequent_terms = materialize(_find_frequent_terms(doc_terms, policy))
    doc_freqs = materialize(
        _compute_document_frequencies(docs, Sieve.of(frequent_terms, "term"), policy)
    )
    disclosing_terms = materialize(
        _find_disclosing_terms(
            doc_terms,
            entities,
            frequent_terms.join(doc_freqs, "term"),
            docs.count(),
            policy,
        )
    )

    bloom_filter = Sieve.of(disclosing_terms, "term").without(
        doc_freqs.join(disclosing_terms, "term", "left_anti"), "term", "n_term"
    )
    schema = f"{ROW_KEY_SCHEMA}, term bigint, broader bigint, start int, end int, broader_text string"
    candidates = materialize(
        map_chunks(
            select_with_row_key(docs),
            lambda chunk: _find_candidate_words(chunk, bloom_filter, policy),
            schema,
        )
    )
    disclosing_forms = disclosing_terms.selectExpr("term as broader", "'' as removal")
    terms = join_dimensions(
        join_dimensions(candidates, {"term": disclosing_terms}, "left_semi"),
        {"broader": disclosing_forms},
        "left",
    )
    term_span = "struct('term' as kind, start, end, coalesce(removal, broader_text) as replacement) as span"

    all_spans = doc_mentions.selectExpr(*ROW_KEY, "explode(spans) as span").union(
        terms.selectExpr(*ROW_KEY, term_span)
    )
    annotated = join_results(
        docs,
        all_spans.groupBy(*ROW_KEY).agg(
            spans.sort_spans(F.collect_set("span"), KINDS).alias("spans")
        ),
    )
    annotated = annotated.withColumn("spans", F.coalesce("spans", F.array()))
    return with_struct_fields(
        annotated,
        apply_chunked_udf(_redact_texts, "sanitised_text string", "text", "spans"),
    )


def _is_valid_mention(kind: str, mention: str) -> bool:
    if kind == "ip":
        return all(
            len(octet) <= 3 and int(octet or 0) <= 255
            for octet in (part.lstrip("0") for part in mention.split("."))
        )
    digits = [int(character) for character in mention if "0" <= character <= "9"]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _hash_entity(kind: str, mention: str) -> int:
    """Normalise and hash a mention so that formatting variants of the same entity share a hash."""
    normalised = (
        re.sub("[^0-9]", "", mention) if kind in ("card", "phone") else mention.lower()
    )
    return xxhash.xxh3_64_intdigest(f"{kind}:{normalised}".encode()) >> 1


def _iter_mentions(
    texts: pa.Array, policy: RedactionPolicy
) -> Iterator[tuple[int, int, int, int, str]]:
    """Yield (row index, entity hash, start, end, kind) for each mention in a chunk."""
    is_candidate = pc.match_substring_regex(
        texts, "" if policy.protected else "[@0-9]"
    ).fill_null(False)
    for row in np.flatnonzero(is_candidate).tolist():
        text = texts[row].as_py()
        for kind, start, end in policy.mentions(text):
            yield row, _hash_entity(kind, text[start:end]), start, end, kind


def _extract_mentions_and_terms(chunk: pa.RecordBatch, policy: RedactionPolicy) -> dict:
    """Return the mention `spans`, distinct `entities` and distinct `terms` of each text that contains a mention."""
    mentions = sorted(_iter_mentions(chunk["text"], policy))
    rows, entities = (
        np.array([mention[:2] for mention in mentions], np.int64).reshape(-1, 2).T
    )
    mention_spans = pa.array(
        [(kind, start, end, f"[{kind}]") for _, _, start, end, kind in mentions],
        _MENTION_TYPE,
    )
    is_first = (np.diff(rows, prepend=-1) != 0) | (np.diff(entities, prepend=-1) != 0)

    matched_rows, mention_row_indices = np.unique(rows, return_inverse=True)
    words = Words.of(chunk["text"].take(matched_rows), ALPHANUMERIC)
    terms = np.append(
        truncate_hashes(words.hashes()), policy.generalised(words.strings())[1]
    )
    term_row_indices, terms, _ = count_hashes_per_row(terms, np.tile(words.owners, 2))
    return {
        **take_row_keys(chunk, matched_rows),
        "spans": to_lists(mention_spans, np.bincount(mention_row_indices)),
        "entities": to_lists(
            pa.array(entities[is_first]), np.bincount(mention_row_indices[is_first])
        ),
        "terms": to_lists(
            pa.array(terms), np.bincount(term_row_indices, minlength=len(matched_rows))
        ),
    }


def _find_frequent_entities(
    doc_mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return one row per `entity` and `ROW_KEY` for entities whose document frequency `n_entity` meets `min_support`.

    Entities that occur in exactly the same documents are disclosed by the same terms, so only one representative is
    kept. Otherwise, duplicates of an address list would produce a cross product of addresses and terms.
    """
    doc_entities = doc_mentions.select(*ROW_KEY, F.explode("entities").alias("entity"))
    documents_hash = F.sum(F.xxhash64(*ROW_KEY).cast("decimal(20, 0)")).alias(
        "documents_hash"
    )
    entities = doc_entities.groupBy("entity").agg(
        F.expr("count(*) as n_entity"), documents_hash
    )
    entity_groups = entities.filter(F.col("n_entity") >= policy.min_support).groupBy(
        "n_entity", "documents_hash"
    )
    representatives = materialize(
        entity_groups.agg(F.expr("min(entity) as entity")).drop("documents_hash")
    )
    return join_dimensions(doc_entities, {"entity": representatives}).distinct()


def _find_frequent_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each `term` that occurs in at least `min_support` of the texts, with that count as `n_mentioning`."""
    terms = (
        texts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.expr("count(*) as n_mentioning"))
    )
    return terms.filter(F.col("n_mentioning") >= policy.min_support)


def _compute_document_frequencies(
    docs: DataFrame, wanted: Sieve, policy: RedactionPolicy
) -> DataFrame:
    """Compute the document frequency `n_term` of each `term` that passes the `wanted` Bloom filter."""
    partial_counts = docs.select("text").mapInArrow(
        lambda texts: _count_terms(texts, wanted, policy), "term bigint, n bigint"
    )
    return partial_counts.groupBy("term").agg(F.expr("sum(n) as n_term"))


def _find_disclosing_terms(
    texts: DataFrame,
    entities: DataFrame,
    term_counts: DataFrame,
    n_documents: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return the hashes of the terms and generalised forms that reach the disclosure threshold for any entity.

    The co-occurrence count of a term and an entity is bounded by both `n_mentioning` and `n_entity`, and the rarest
    entities are the easiest to disclose. Terms and pairs below the threshold even at these bounds are pruned before
    co-occurrences are counted.
    """

    def meets_threshold(n_entity: Column, n_cooccurrences: Column) -> Column:
        entity_bits = F.log2(float(n_documents) / n_entity)
        pmi = entity_bits + F.log2(n_cooccurrences / F.col("n_term"))
        return (pmi > 0) & (pmi >= policy.max_disclosure * entity_bits)

    n_entity, n_mentioning, n_cooccurrences = map(
        F.col, ("n_entity", "n_mentioning", "n_together")
    )
    candidates = materialize(
        term_counts.filter(
            meets_threshold(F.lit(max(policy.min_support, 1)), n_mentioning)
        )
    )
    doc_terms = texts.mapInArrow(
        partial(_explode_candidate_terms, wanted=Sieve.of(candidates, "term")),
        f"{ROW_KEY_SCHEMA}, term bigint",
    )
    pairs = join_dimensions(materialize(doc_terms), {"term": candidates}).join(
        entities, ROW_KEY
    )
    candidate_pairs = pairs.filter(
        meets_threshold(n_entity, F.least(n_entity, n_mentioning))
    )
    pair_counts = candidate_pairs.groupBy("entity", "n_entity", "term", "n_term").agg(
        F.expr("count(*) as n_together")
    )
    is_disclosing = (n_cooccurrences >= policy.min_support) & meets_threshold(
        n_entity, n_cooccurrences
    )
    return pair_counts.filter(is_disclosing).select("term").distinct()


def _explode_candidate_terms(
    batches: Iterator[pa.RecordBatch], wanted: Sieve
) -> Iterator[pa.RecordBatch]:
    """Explode `terms` into (`ROW_KEY`, `term`) rows, keeping the terms that pass the `wanted` Bloom filter."""
    for batch in batches:
        terms = flatten_lists(batch["terms"])
        is_candidate = wanted.passes(terms)
        yield pa.record_batch(
            {
                **take_row_keys(
                    batch, list_parent_indices(batch["terms"])[is_candidate]
                ),
                "term": terms[is_candidate],
            }
        )


def _count_terms(
    batches: Iterator[pa.RecordBatch], wanted: Sieve, policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial document frequencies for the terms and generalised forms that pass `wanted`."""
    buffered_terms, counts = np.empty((2, 0), np.int64)
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"], ALPHANUMERIC)
        terms = np.append(
            truncate_hashes(words.hashes()), policy.generalised(words.strings())[1]
        )
        is_candidate = wanted.passes(terms)
        _, terms, _ = count_hashes_per_row(
            terms[is_candidate], np.tile(words.owners, 2)[is_candidate]
        )
        buffered_terms, inverse = np.unique(
            np.append(buffered_terms, terms), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, np.ones_like(terms))).astype(
            np.int64
        )
        if len(buffered_terms) > _MAX_BUFFERED_TERMS:
            yield pa.record_batch({"term": buffered_terms, "n": counts})
            buffered_terms, counts = np.empty((2, 0), np.int64)
    yield pa.record_batch({"term": buffered_terms, "n": counts})


def _find_candidate_words(
    chunk: pa.RecordBatch, bloom_filter: Sieve, policy: RedactionPolicy
) -> dict:
    """Return the words that pass the Bloom filter of disclosing terms and are not contained in a mention."""
    words = Words.of(chunk["text"], ALPHANUMERIC)
    terms = truncate_hashes(words.hashes())
    candidates = np.flatnonzero(bloom_filter.passes(terms))
    row_indices = words.owners[candidates]
    starts, ends = words.code_points(
        np.stack([words.starts[candidates], words.ends[candidates]]), row_indices
    )

    mentions = _iter_mentions(chunk["text"], policy)
    mention_bounds = [
        (row << 32 | start, row << 32 | end) for row, _, start, end, _ in mentions
    ]
    mention_starts, mention_ends = np.array(sorted([(-1, -1), *mention_bounds])).T
    masked_up_to = np.maximum.accumulate(mention_ends)[
        np.searchsorted(mention_starts, row_indices << 32 | starts, "right") - 1
    ]
    is_unmasked = row_indices << 32 | ends > masked_up_to
    forms, form_hashes = policy.generalised(
        words.strings().take(candidates[is_unmasked])
    )
    return {
        **take_row_keys(chunk, row_indices[is_unmasked]),
        "term": terms[candidates[is_unmasked]],
        "start": starts[is_unmasked],
        "end": ends[is_unmasked],
        "broader": form_hashes,
        "broader_text": forms,
    }


def _redact_texts(texts: pa.Array, all_spans: pa.Array) -> dict:
    def redact(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["end"] > cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
                cursor = span["end"]
        return "".join([*parts, text[cursor:]])

    return {
        "sanitised_text": list(
            map(redact, texts.fill_null("").to_pylist(), all_spans.to_pylist())
        )
    }
