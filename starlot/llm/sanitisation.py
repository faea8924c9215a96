"""Information-theoretic sanitisation: redact protected entities and the terms that disclose them.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). An entity ``c`` has information content ``-log p(c)``. The *disclosure* of a term ``t`` is
the fraction of that information it reveals, ``log(p(c | t) / p(c)) / -log p(c)``, which is 1 if
``t`` never occurs without ``c``. Probabilities are relative document frequencies, and a term
co-occurs with an entity if it appears anywhere in the same document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.llm import batches, corpus, personal_data
from starlot.llm.personal_data import Span
from starlot.operators.joins import lookup_join
from starlot.scratch import staged

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REMOVED]"

_MENTIONS_TYPE = pa.struct(
    {"entities": pa.list_(pa.string()), "covered": pa.list_(pa.string())}
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REDACTION_RESULT_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_TYPE), "safe_text": pa.string()}
)


def truncated(term: Column) -> Column:
    """Generalise a term by truncation (the default), e.g. postal code ``90210`` to ``90*``."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 2), F.lit("*")))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configures which entities are protected and how much a term may disclose about them."""

    protected: Sequence[str] = ()
    """Case-insensitive names or phrases to protect in addition to ``personal_data`` matches."""
    max_disclosure: float = 0.9
    """Terms above this threshold are generalised, or removed if the generalisation exceeds it."""
    broader: Callable[[Column], Column] = truncated
    """Maps a lower-case term to its generalisation (e.g. via a taxonomy), or null if none."""
    min_texts: int = 2
    """Minimum number of texts where a term and an entity must co-occur. Duplicates count once."""
    everywhere: bool = False
    """Whether to also redact revealing terms in documents that contain no protected entity."""


def find_spans(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each input row's ``doc_id`` and the ``spans`` to redact, as (kind, start, end).

    Spans are ordered by kind (email, ip, card, phone, protected, generalised, removed) and then by
    start. Offsets are in code points and ends are exclusive.

    Null or empty texts have no spans, and long texts are never truncated. Duplicate rows get
    identical results and each counts as a document. Null ids pass through, extra columns are
    ignored, and empty input gives empty output.
    """
    return _redact_documents(corpus.select_text_columns(docs), policy).select(
        "row.doc_id", "spans"
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact the spans from ``find_spans``, preserving all rows and columns of ``docs``.

    Entities are replaced with a placeholder for their kind, such as ``[EMAIL]``; overlapping
    entities use the first one's placeholder. Revealing terms are replaced with their generalisation
    or ``[REMOVED]``. Texts without spans are unchanged.
    """
    return corpus.unpack_rows(_redact_documents(docs, policy), text=F.col("safe_text"))


def find_revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each lower-case ``term`` above the threshold, its ``disclosure`` and ``replacement``.

    Terms that occur only inside entities are excluded, since they are redacted with the entity.
    """
    mentions = staged(_extract_mentions(docs, policy))
    entities = staged(_find_recurring_entities(mentions, policy))
    hashed = docs.select(corpus.text_hash().alias("text_hash"), "text")
    entity_docs = corpus.flag_possible_matches(hashed, entities, ["text_hash"]).filter(
        "may_match"
    )
    doc_terms = staged(
        entity_docs.select(
            "text_hash", _explode_with_generalisations(_distinct_terms(), policy)
        )
    )

    occurrences = docs.select(_explode_with_generalisations(_distinct_terms(), policy))
    candidates = corpus.flag_possible_matches(occurrences, doc_terms, ["term"]).filter(
        "may_match"
    )
    term_counts = candidates.groupBy("term").agg(F.count("*").alias("n_term"))
    term_counts = staged(term_counts.filter(F.col("n_term") >= policy.min_texts))
    information_content = F.log(F.lit(docs.count()) / F.col("n_entity"))

    def compute_disclosure(cooccurrence_col: str) -> Column:
        return 1 + F.try_divide(
            F.log(F.col(cooccurrence_col) / F.col("n_term")), information_content
        )

    # Prune pairs that cannot exceed the threshold even if all the entity's documents have the term.
    terms_with_counts = lookup_join(doc_terms, term_counts, ["term"], "inner")
    pairs = (
        lookup_join(
            terms_with_counts, entities, ["text_hash"], "inner", skewed_like=doc_terms
        )
        .filter(compute_disclosure("n_entity") > policy.max_disclosure)
        .groupBy("entity", "n_entity", "term", "n_term")
        .agg(
            F.count("*").alias("n_both"), F.count_distinct("text_hash").alias("n_texts")
        )
        .filter(F.col("n_texts") >= policy.min_texts)
    )
    max_disclosures = pairs.groupBy("term", "n_term").agg(
        F.max(compute_disclosure("n_both")).alias("disclosure")
    )
    risky_terms = staged(
        max_disclosures.filter(F.col("disclosure") > policy.max_disclosure)
    )

    covered_terms = mentions.select(F.explode("covered").alias("term"))
    covered_terms = covered_terms.groupBy("term").agg(F.count("*").alias("n_term"))
    exposed_terms = risky_terms.join(covered_terms, ["term", "n_term"], "left_anti")
    unsafe_generalisations = risky_terms.selectExpr(
        "term AS broader", "true AS is_unsafe"
    )
    generalised = exposed_terms.withColumn("broader", policy.broader(F.col("term")))
    generalised = lookup_join(generalised, unsafe_generalisations, ["broader"])
    replacement = F.coalesce(
        F.when(F.isnull("is_unsafe"), F.col("broader")), F.lit(REDACTION_PLACEHOLDER)
    )
    return generalised.select("term", "disclosure", replacement.alias("replacement"))


def _redact_documents(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return each packed ``row`` with its ``spans`` and ``safe_text`` (null if it has no spans)."""
    protected = tuple(policy.protected)
    everywhere = policy.everywhere

    @F.arrow_udf(
        "spans array<struct<kind string, start long, end long>>, safe_text string"
    )
    def redact_batch(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        results = [
            _redact_text(text or "", protected, dict(terms or ()), everywhere)
            for text, terms in zip(batches.each(texts), batches.each(replacements))
        ]
        return pa.array(results, _REDACTION_RESULT_TYPE)

    unmatched, candidates = corpus.split_by_findings(
        docs, _build_replacement_maps(docs, policy)
    )
    text = corpus.text("row.text")
    candidate_text = F.when(
        _may_contain_entity(text, policy) | F.col("replacements").isNotNull(), text
    )
    rows = unmatched.unionByName(candidates, allowMissingColumns=True)
    return rows.select(
        "row", redact_batch(candidate_text, "replacements").alias("out")
    ).select("row", "out.*")


def _build_replacement_maps(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Build a ``replacements`` map, keyed by term, for each document with revealing terms."""
    revealing_terms = staged(find_revealing_terms(docs, policy).drop("disclosure"))
    candidate_docs = (
        docs
        if policy.everywhere
        else docs.filter(_may_contain_entity(corpus.text(), policy))
    )
    occurrences = candidate_docs.select(
        *corpus.key(), _distinct_terms().alias("terms")
    ).select(*corpus.KEY_COLUMNS, F.explode_outer("terms").alias("term"))
    candidate_terms = staged(
        corpus.flag_possible_matches(occurrences, revealing_terms, ["term"]).filter(
            "may_match"
        )
    )
    replacement_map = F.map_from_entries(F.collect_set(F.struct("term", "replacement")))
    matches = lookup_join(candidate_terms, revealing_terms, ["term"], "inner")
    return staged(
        matches.groupBy(*corpus.KEY_COLUMNS).agg(replacement_map.alias("replacements"))
    )


def _extract_mentions(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Extract each document's distinct ``entities`` and ``covered`` terms found only in them."""
    protected = tuple(policy.protected)

    @F.arrow_udf("entities array<string>, covered array<string>")
    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_text_mentions(text, protected) for text in batches.each(texts)],
            _MENTIONS_TYPE,
        )

    candidate_docs = docs.filter(_may_contain_entity(corpus.text(), policy))
    mentions = candidate_docs.select(
        *corpus.key(), extract_batch(corpus.text()).alias("mentions")
    )
    return mentions.select("text_hash", "mentions.*")


def _find_recurring_entities(
    mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Find entities that occur in at least ``policy.min_texts`` distinct texts.

    Returns one row per ``entity`` and ``text_hash``, with the document count ``n_entity``.

    Entities that occur in exactly the same texts are disclosed by the same terms, so they are
    merged. A recurring list of addresses is then joined to its terms once, not once per address.
    """
    entity_mentions = mentions.select("text_hash", F.explode("entities").alias("name"))
    entity_mentions = staged(entity_mentions.groupBy("name", "text_hash").count())
    recurring = staged(
        entity_mentions.groupBy("name")
        .agg(
            F.bit_xor("text_hash").alias("entity"),
            F.sum("count").alias("n_entity"),
            F.count("*").alias("n_texts"),
        )
        .filter(F.col("n_texts") >= policy.min_texts)
    )
    matches = lookup_join(entity_mentions, recurring, ["name"], "inner")
    return matches.select("text_hash", "entity", "n_entity").distinct()


def _may_contain_entity(text: Column, policy: SanitisationPolicy) -> Column:
    return (
        F.lit(True)
        if policy.protected
        else text.rlike(personal_data.PII_PREFILTER_PATTERN)
    )


def _distinct_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(corpus.text()), F.lit(TERM_PATTERN), 0)
    )


def _explode_with_generalisations(terms: Column, policy: SanitisationPolicy) -> Column:
    """Explode the distinct ``terms`` and their generalisations, so both are scored the same way."""
    all_terms = corpus.let(
        lambda x: F.array_union(x, F.transform(x, policy.broader)), terms
    )
    return F.explode(F.array_compact(all_terms)).alias("term")


def _find_entity_spans(text: str, protected: Sequence[str]) -> list[Span]:
    spans = list(personal_data.find(text))
    if protected:
        matches = regex.finditer(r"(?i)(?<!\w)\L<names>(?!\w)", text, names=protected)
        spans += [Span("protected", *match.span()) for match in matches]
    return spans


def _iter_terms_outside_entities(
    text: str, entities: Sequence[Span]
) -> Iterator[regex.Match]:
    cursor = 0
    for start, end in [*sorted(span[1:] for span in entities), (len(text), len(text))]:
        if start > cursor:
            yield from regex.finditer(TERM_PATTERN, text, pos=cursor, endpos=start)
        cursor = max(cursor, end)


def _extract_text_mentions(
    text: str, protected: Sequence[str]
) -> tuple[list[str], list[str]]:
    entities = _find_entity_spans(text, protected)
    entity_text = " ".join(text[span.start : span.end] for span in entities)
    if covered_terms := {
        term.lower() for term in regex.findall(TERM_PATTERN, entity_text)
    }:
        covered_terms.difference_update(
            match[0].lower() for match in _iter_terms_outside_entities(text, entities)
        )
    return sorted(
        {personal_data.normalise_entity(text, span) for span in entities}
    ), sorted(covered_terms)


def _redact_text(
    text: str,
    protected: Sequence[str],
    replacements: Mapping[str, str],
    everywhere: bool,
) -> tuple[list[Span], str | None]:
    """Return the spans in ``text`` and the redacted text, which is None if there are no spans."""
    entities = _find_entity_spans(text, protected)
    edits = {span: f"[{span.kind.upper()}]" for span in entities}
    if replacements and (entities or everywhere):
        term_edits = [
            (
                Span(
                    (
                        "removed"
                        if replacement == REDACTION_PLACEHOLDER
                        else "generalised"
                    ),
                    *match.span(),
                ),
                replacement,
            )
            for match in _iter_terms_outside_entities(text, entities)
            if (replacement := replacements.get(match[0].lower()))
        ]
        edits.update(sorted(term_edits))

    parts, cursor = [], 0
    for span in sorted(edits, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], edits[span]]
        cursor = max(cursor, span.end)
    return list(edits), "".join([*parts, text[cursor:]]) if edits else None
