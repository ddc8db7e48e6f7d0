"""Redacts PII and the terms that could reveal it. No Python code runs on the executors.

Masking an address is not enough if a nearby word only ever occurs in the corpus with that address. Following
Sánchez and Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), a term's
disclosure score for an entity is their pointwise mutual information divided by the entity's information content:
0 if the term is independent of the entity, 1 if it implies the entity.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    format_string,
    greatest,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    sum_distinct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from evenkeel.llm.corpus import DOC_KEY, join_findings, document_key, unique_column_name
from evenkeel.llm.spans import empty_if_null
from evenkeel.operators.joins import fanout_join, lookup_join
from evenkeel.operators.profiling import union_all
from evenkeel.plans.materialize import materialize, scratch_scope

NAME, TERM = "name", "term"

_TERM_CHAR = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR}++"
_IPV4_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"


@dataclass(frozen=True)
class _PiiKind:
    """A kind of PII, detected as the leftmost matches of `pattern` that pass `is_valid`."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _is_card_number(text: Column) -> Column:
    """Check that `text` has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(text)), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        F.length(_extract_digits(text)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long runs.
_PII_KINDS = (
    _PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        lower,
    ),
    _PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(rf"^(?:{_IPV4_OCTET}\.){{3}}{_IPV4_OCTET}$"),
        lower,
    ),
    _PiiKind("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits),
    _PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: F.length(_extract_digits(text)).between(10, 15),
        _extract_digits,
    ),
)
PII_KIND_NAMES = tuple(kind.name for kind in _PII_KINDS)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for redacting terms that disclose an entity.

    A term and an entity co-occur if they appear anywhere in the same document. `min_texts` is the minimum support:
    co-occurrence in fewer distinct texts is treated as chance. With a value of 1, every word that occurs only once
    would imply the entities in its text. A term is generalised when its disclosure score is at least
    `generalise_at`, and removed when it is at least `remove_at`.
    """

    generalise_at: float = 0.9
    remove_at: float = 1.0
    min_texts: int = 2


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    names: Sequence[str] = (),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add the PII `spans` found in each `text`, and the redacted text as `sanitised`.

    Each span has a `kind`, `start` and `end` offsets in code points, and a `replacement`. Spans are sorted by start,
    then in `PII_KIND_NAMES` order. Protected entities are email addresses, IP addresses, card numbers, phone numbers
    and the given `names`, matched case-insensitively. Each entity is replaced by a placeholder for its kind, such as
    `[email]` or `[name]`. Spans of different kinds may overlap.

    In documents that mention an entity, each term that discloses it becomes a span of kind `term`. The term is
    either removed or generalised to its `broader` term in `taxonomy`, falling back to a placeholder such as
    `[email-related]`. Documents without entities are unchanged.

    Null or empty text yields no spans and an empty string. Duplicate rows count towards the probabilities, but only
    once towards `min_texts`. Term frequencies are computed over the whole corpus with map-side aggregation.
    Empty input returns an empty result, and existing columns with the output names are overwritten.
    """
    kinds = (*_PII_KINDS, _build_name_kind(names)) if any(names) else _PII_KINDS
    with scratch_scope(docs.sparkSession) as materialize_result:
        texts = materialize(_texts_with_entities(docs, kinds))
        mentions = materialize(union_all(_find_mentions(texts, kind) for kind in kinds))
        term_spans = _build_replacements(
            _find_disclosing_terms(docs, texts, mentions, policy), policy, taxonomy
        )
        spans = materialize_result(_collect_document_spans(mentions, term_spans))
    docs_with_spans = join_findings(docs, spans).withColumn(
        "spans", empty_if_null("spans")
    )
    chars_col = unique_column_name(docs_with_spans, "_characters")
    return (
        docs_with_spans.withColumn(
            chars_col, when(size("spans") > 0, split("text", ""))
        )
        .withColumn(
            "sanitised",
            coalesce(_replace_spans(col(chars_col), col("spans")), "text", lit("")),
        )
        .withColumn(
            "spans", transform("spans", lambda span: span.dropFields("rank", "resumed"))
        )
        .drop(chars_col)
    )


def _build_name_kind(names: Sequence[str]) -> _PiiKind:
    names_pattern = "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    )
    return _PiiKind(
        NAME,
        f"(?iu)(?<!{_TERM_CHAR})(?:{names_pattern})(?!{_TERM_CHAR})",
        lambda _: lit(True),
        lower,
    )


def _texts_with_entities(docs: DataFrame, kinds: Sequence[_PiiKind]) -> DataFrame:
    """Return the `key`, `text`, `text_hash` and row `count` of each distinct document that mentions an entity."""
    has_entity = reduce(
        or_, (exists(_all_matches(kind.pattern), kind.is_valid) for kind in kinds)
    )
    if kinds is _PII_KINDS:
        has_entity = when(col("text").rlike("[0-9@]"), has_entity)
    texts = (
        docs.filter(has_entity).groupBy(document_key().alias(DOC_KEY), "text").count()
    )
    return texts.withColumn("text_hash", xxhash64("text"))


def _collect_document_spans(mentions: DataFrame, term_spans: DataFrame) -> DataFrame:
    entity_spans = mentions.select(
        DOC_KEY,
        "kind",
        "start",
        "end",
        format_string("[%s]", "kind").alias("replacement"),
    )
    preceding_window = (
        Window.partitionBy(DOC_KEY)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        entity_spans.unionByName(term_spans)
        .withColumn(
            "rank", array_position(lit([*PII_KIND_NAMES, NAME, TERM]), col("kind"))
        )
        .withColumn("resumed", coalesce(F.max("end").over(preceding_window), lit(0)))
        .groupBy(DOC_KEY)
        .agg(
            collect_list(
                struct("start", "rank", "end", "kind", "replacement", "resumed")
            ).alias("spans")
        )
        .withColumn("spans", sort_array("spans"))
    )


def _all_matches(pattern: str) -> Column:
    return regexp_extract_all("text", lit(pattern), 0)


def _locate_matches(texts: DataFrame, pattern: str) -> DataFrame:
    """Return each `match` of `pattern` with `start` and `end` offsets from a running sum of match and gap lengths."""
    matches = zip_with(
        _all_matches(pattern),
        split("text", pattern),
        lambda match, gap: struct(
            match.alias("match"), (F.length(gap) + F.length(match)).alias("advance")
        ),
    )
    end = F.sum("step.advance").over(Window.partitionBy(DOC_KEY).orderBy("number"))
    return (
        texts.select(
            DOC_KEY, "count", "text_hash", posexplode(matches).alias("number", "step")
        )
        .filter(col("step.match").isNotNull())
        .select(DOC_KEY, "count", "text_hash", "step.match", end.alias("end"))
        .withColumn("start", col("end") - F.length("match"))
    )


def _find_mentions(texts: DataFrame, kind: _PiiKind) -> DataFrame:
    """Locate mentions of `kind`, normalising different formats of an address or number to the same `entity`."""
    match = col("match")
    entity_columns = {
        "kind": lit(kind.name),
        "entity": concat(lit(f"{kind.name}:"), kind.identity(match)),
    }
    return (
        _locate_matches(texts, kind.pattern)
        .filter(kind.is_valid(match))
        .withColumns(entity_columns)
        .drop("match")
    )


def _find_disclosing_terms(
    docs: DataFrame, texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Locate terms that disclose an entity in their document. `worst` holds the highest score and its entity."""
    candidate_mentions = lookup_join(
        mentions, materialize(_entities_to_score(mentions, policy)), "entity", "inner"
    )
    entities = materialize(
        candidate_mentions.select("text_hash", "entity", "with_entity").distinct()
    )
    terms = materialize(
        _terms_to_score(docs, texts.join(candidate_mentions, DOC_KEY, "semi"), policy)
    )
    n_docs = docs.count()
    threshold = min(policy.generalise_at, policy.remove_at)

    def score_disclosure(pair_count: Column) -> Column:
        return 1 - try_divide(
            log(col("with_term") / pair_count), log(n_docs / col("with_entity"))
        )

    # The lower document frequency is an upper bound on co-occurrence, which prunes most pairs before aggregation.
    pairs = fanout_join(terms, entities, "text_hash")
    pairs = pairs.filter(
        score_disclosure(least("with_term", "with_entity")) >= threshold
    )
    disclosing_pairs = materialize(
        _count_with_min_support(
            pairs, ["entity", TERM, "with_entity", "with_term"], "with_both", policy
        )
        .select("entity", TERM, score_disclosure(col("with_both")).alias("disclosure"))
        .filter(col("disclosure") >= threshold)
    )
    max_scores = materialize(
        lookup_join(pairs, disclosing_pairs, ["entity", TERM], "inner")
        .groupBy(DOC_KEY, TERM)
        .agg(F.max(struct("disclosure", "entity")).alias("worst"))
    )
    return _find_terms_outside_mentions(
        texts.join(max_scores, DOC_KEY, "semi"), mentions
    ).join(max_scores, [DOC_KEY, TERM])


def _entities_to_score(mentions: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each `entity` that meets the minimum support, with its document frequency as `with_entity`.

    Entities that occur in exactly the same texts have identical scores, so only the maximum is kept as their
    representative. A list of addresses quoted in several texts then costs the same as a single address.
    """
    fingerprint = sum_distinct(col("text_hash").cast("decimal(38,0)")).alias(
        "fingerprint"
    )
    return (
        _count_with_min_support(mentions, ["entity"], "with_entity", policy)
        .join(mentions.groupBy("entity").agg(fingerprint), "entity")
        .groupBy("with_entity", "fingerprint")
        .agg(F.max("entity").alias("entity"))
        .drop("fingerprint")
    )


def _terms_to_score(
    docs: DataFrame, texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return one row per document and `term` for terms that meet the minimum support in `texts`.

    `with_term` is the term's document frequency across all of `docs`.
    """
    exploded_terms = explode(
        array_distinct(transform(_all_matches(_TERM_PATTERN), lower))
    ).alias(TERM)
    terms = materialize(texts.select(DOC_KEY, "count", "text_hash", exploded_terms))
    frequent_terms = materialize(
        _count_with_min_support(terms, [TERM], "documents", policy).select(TERM)
    )
    doc_frequencies = (
        docs.select(exploded_terms).groupBy(TERM).agg(count("*").alias("with_term"))
    )
    return lookup_join(
        terms, materialize(doc_frequencies.join(frequent_terms, TERM)), TERM, "inner"
    )


def _build_replacements(
    terms: DataFrame, policy: DisclosurePolicy, taxonomy: DataFrame | None
) -> DataFrame:
    generalised = format_string("[%s-related]", substring_index("worst.entity", ":", 1))
    if taxonomy is not None:
        broader_terms = taxonomy.groupBy(lower(TERM).alias(TERM)).agg(
            F.min("broader").alias("broader")
        )
        terms = lookup_join(terms, broader_terms, TERM)
        generalised = coalesce("broader", generalised)
    replacement = when(col("worst.disclosure") >= policy.remove_at, "").otherwise(
        generalised
    )
    return terms.select(
        DOC_KEY,
        lit(TERM).alias("kind"),
        "start",
        "end",
        replacement.alias("replacement"),
    )


def _count_with_min_support(
    occurrences: DataFrame,
    group_cols: list[str],
    count_col: str,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Count documents per group as `count_col`, keeping groups found in at least `policy.min_texts` distinct texts."""
    return (
        occurrences.select(*group_cols, DOC_KEY, "count", "text_hash")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias(count_col), count_distinct("text_hash").alias("texts")
        )
        .filter(col("texts") >= policy.min_texts)
        .drop("texts")
    )


def _find_terms_outside_mentions(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the `start` and `end` of each `term` that does not overlap an entity mention."""
    terms = (
        _locate_matches(texts, _TERM_PATTERN)
        .withColumn(TERM, lower("match"))
        .drop("match")
    )
    start = col("start")
    end = col("end")
    is_mention = col("entity").isNotNull()
    running_window = Window.partitionBy(DOC_KEY).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        terms.unionByName(mentions, allowMissingColumns=True)
        .withColumn(
            "last_end", F.max(when(is_mention, end)).over(running_window.orderBy(start))
        )
        .withColumn(
            "next_start",
            F.min(when(is_mention, start)).over(running_window.orderBy(-start)),
        )
        .filter(
            ~is_mention
            & ~((col("last_end") > start) | (col("next_start") < end)).eqNullSafe(True)
        )
        .select(DOC_KEY, TERM, start, end)
    )


def _replace_spans(chars: Column, spans: Column) -> Column:
    """Rebuild the text from `chars` with each span replaced. `resumed` is the maximum end of the preceding spans."""

    def slice_text(start: Column, end: Column) -> Column:
        length = greatest(end - start, lit(0))
        return array_join(
            F.slice(chars, (start + 1).cast("int"), length.cast("int")), ""
        )

    def render_segment(span: Column) -> Column:
        ends_after_previous = span["end"] > span["resumed"]
        return when(
            ends_after_previous,
            concat(slice_text(span["resumed"], span["start"]), span["replacement"]),
        )

    suffix = slice_text(array_max(spans["end"]), size(chars))
    return concat(array_join(transform(spans, render_segment), ""), suffix)
