"""Redacts personal identifiers (PII) and the terms that reveal them through co-occurrence.

Identifiers matched by regex patterns are the protected entities. A term t discloses the fraction
PMI(e; t) / IC(e) of the information in an entity e, with probabilities estimated from document
frequencies over the whole corpus (Sánchez and Batet, "C-sanitized: a privacy model for document
redaction and sanitization", JASIST 2016). Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papertrends.llm.arrays import bind
from papertrends.llm.corpus import join_by_digest, text_digest, text_or_empty
from papertrends.llm.spans import (
    SpanPattern,
    sort_by_start,
    slice_fixed_width,
    encode_fixed_width,
    matches,
    find_pattern_spans,
    replace_spans,
    span,
)
from papertrends.operators.skew import SaltedJoin, salted_join
from papertrends.workspace import Staging, save_result

TERM = r"[\p{L}\p{M}\p{N}]+"
REMOVED = "[REMOVED]"
TERMS_PER_TILE = 512


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings that control when a term is sanitised and how it is generalised.

    max_disclosure: sanitise terms that disclose at least this fraction of an entity's information.
    min_texts: the minimum number of distinct texts in which the term and entity must co-occur; a
        single co-occurrence is not evidence of an association.
    stem: the number of leading characters kept when a term is generalised.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    stem: int = 3


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = _extract_digits(value)
    products = F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight)
    luhn_sum = F.aggregate(products, F.lit(0), lambda total, product: total + product)
    return F.when(F.length(digits).between(12, 19), luhn_sum % 10 == 0)


# The possessive quantifiers and lookbehinds don't change what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue=lambda text: text.contains("@"),
    ),
    SpanPattern(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    SpanPattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    SpanPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        clue=lambda text: text.contains("+"),
    ),
)


def _texts_with_entities(documents: DataFrame) -> DataFrame:
    """Return each distinct text containing PII, with its row count `copies` and `identifiers`."""
    text = text_or_empty()
    identifiers = F.when(text.rlike("[0-9@]"), find_pattern_spans(text, PATTERNS))
    # Drop rows with a generator, since pushing down a filter would evaluate the patterns twice.
    non_empty_identifiers = F.explode(
        F.filter(F.array(identifiers), lambda spans: F.size(spans) > 0)
    )
    return (
        documents.select("text", non_empty_identifiers.alias("identifiers"))
        .groupBy(text_digest())
        .agg(
            F.count("*").alias("copies"),
            F.first("text").alias("text"),
            F.first("identifiers").alias("identifiers"),
        )
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per distinct `entity` in each text."""

    def hash_entity(encoded_text: Column, identifier: Column) -> Column:
        value = slice_fixed_width(encoded_text, identifier.start, identifier.end)
        value = F.when(
            identifier.kind.isin("card", "phone"), _extract_digits(value)
        ).otherwise(F.lower(value))
        return F.xxhash64(identifier.kind, value)

    entities = bind(
        encode_fixed_width(F.col("text")),
        lambda encoded_text: F.transform(
            "identifiers", lambda identifier: hash_entity(encoded_text, identifier)
        ),
    )
    return texts.select(
        "digest", "copies", F.explode(F.array_distinct(entities)).alias("entity")
    )


def _filter_recurring_mentions(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Keep entities found in at least `min_texts` texts and add document frequency `with_entity`.

    Entities that occur in exactly the same texts are revealed by the same terms, so only one
    representative is kept.
    """
    text_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "digest")) for seed in range(2))
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("texts"),
            text_set_hash.alias("holders"),
        )
        .where(F.col("texts") >= min_texts)
        .groupBy("holders", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return salted_join(mentions, entities.drop("holders"), ["entity"], ["digest"])


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), 0))


def _information_content(count: str, total: int) -> Column:
    return F.log(F.lit(float(total)) / F.col(count))


def _reveals_entity(
    cooccurrence_count: Column, total: int, policy: SanitisationPolicy
) -> Column:
    information = _information_content("with_entity", total)
    mutual_information = information + F.log(cooccurrence_count / F.col("with_term"))
    return (information > 0) & (
        mutual_information >= information * policy.max_disclosure
    )


def _tile_term_occurrences(
    texts: DataFrame, mentions: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return the `terms` found in each text that has a mention, split into bounded-size `tiles`."""
    text_terms = texts.join(mentions, "digest", "left_semi").select(
        "digest", _extract_terms(F.col("text"))
    )
    text_terms = text_terms.toDF("digest", "terms").selectExpr(
        "digest",
        f"int(ceil(size(terms) / {TERMS_PER_TILE})) AS tiles",
        "posexplode_outer(terms) AS (place, term)",
    )
    tiled = text_terms.selectExpr("digest", "term", "tiles", "place % tiles AS tile")
    return salted_join(tiled, terms, ["term"], ["digest"])


def _meetings(
    held: DataFrame,
    mentions: DataFrame,
    total: int,
    policy: SanitisationPolicy,
    staging: Staging,
) -> DataFrame:
    """Return the per-text co-occurrences of each `entity` with each `term` that could reveal it.

    `held` contains the tiled term occurrences. A term is pruned if it is too frequent to reveal the
    entity even if it appeared in all of the entity's documents. When a pair must co-occur in
    multiple texts, the entity's longest text is probed only for terms from its other texts. This
    avoids a cross join between all the entities and terms of a directory page.
    """
    term_counts = held.groupBy("digest", "tiles").count()
    mentions_with_counts = staging.pin(
        salted_join(mentions, term_counts, ["digest"], ["entity"])
    )
    entity_join = SaltedJoin(
        mentions_with_counts, ["entity"], ["digest"], mentions_with_counts.count()
    )
    with_longest = entity_join.with_least(
        mentions_with_counts, "longest", F.struct(-F.col("count"), "digest")
    )
    is_deferred = (F.col("longest.digest") == F.col("digest")) & F.lit(
        policy.min_texts > 1
    )

    tiled = with_longest.where(~is_deferred).withColumn(
        "tile", F.expr("explode(sequence(0, tiles - 1))")
    )
    columns = *mentions.columns, "term", "with_term"
    cooccurrences = tiled.join(held, ["digest", "tile"]).select(*columns)
    cooccurrences = staging.pin(
        cooccurrences.where(_reveals_entity(F.col("with_entity"), total, policy))
    )
    pairs = cooccurrences.select("entity", "term").distinct()
    deferred_pairs = salted_join(
        pairs, with_longest.where(is_deferred), ["entity"], ["term"]
    )
    return cooccurrences.union(
        staging.pin(deferred_pairs.join(held, ["digest", "term"]).select(*columns))
    )


def _find_disclosures(
    cooccurrences: DataFrame,
    terms: DataFrame,
    total: int,
    policy: SanitisationPolicy,
    staging: Staging,
) -> DataFrame:
    """Return each `entity` with each `term` that reveals it, and whether the stem is safe to keep.

    A stem's document frequency is at least that of its most frequent term, which gives an upper
    bound on the information it discloses.
    """
    stem = F.substring("term", 1, policy.stem).alias("stem")
    disclosures = staging.pin(
        cooccurrences.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .where(
            (F.col("texts") >= policy.min_texts)
            & _reveals_entity(F.col("with_both"), total, policy)
        )
        .select("entity", "term", "with_entity", stem)
    )
    stem_counts = terms.groupBy(stem).agg(F.max("with_term").alias("with_stem"))
    joined = SaltedJoin(
        disclosures, ["stem"], ["entity", "term"], disclosures.count()
    ).join(disclosures, stem_counts)
    threshold = _information_content("with_entity", total) * policy.max_disclosure
    is_safe = _information_content("with_stem", total) < threshold
    return joined.select("entity", "term", is_safe.alias("stem_is_safe"))


def _find_term_spans(
    texts: DataFrame, sensitive_terms: DataFrame, stem_length: int
) -> DataFrame:
    """Return each text's spans and replacements for sensitive terms not covered by identifiers."""
    texts = texts.join(sensitive_terms, "digest", "left_semi")
    identifier_end = F.when(F.col("term").isNull(), F.col("end")).otherwise(0)
    max_identifier_end = F.max(identifier_end).over(
        Window.partitionBy("digest").orderBy("start")
    )
    occurrences = (
        texts.select("digest", F.inline(matches(F.col("text"), TERM)))
        .withColumn("term", F.lower("value"))
        .join(sensitive_terms, ["digest", "term"])
        .unionByName(
            texts.select("digest", F.inline("identifiers")), allowMissingColumns=True
        )
        .withColumn("hidden_to", max_identifier_end)
        .where(F.col("end") > F.col("hidden_to"))
    )
    can_generalise = F.col("stem_is_safe") & (F.length("value") > stem_length)
    kind = F.when(can_generalise, "generalised").otherwise("removed")
    generalised_term = F.concat(F.substring("value", 1, stem_length), F.lit("*"))
    replacement = (
        F.when(can_generalise, generalised_term).otherwise(REMOVED).alias("replacement")
    )
    spans = F.collect_list(span(kind, F.col("start"), F.col("end"), replacement))
    return occurrences.groupBy("digest").agg(spans.alias("terms"))


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add `spans` (kind, start, end, replacement), ordered by start, and `sanitised_text`.

    Identifiers matching `PATTERNS` are replaced with a placeholder for their kind. A term that
    reveals an identifier anywhere in the same text is replaced throughout that text: it is
    `generalised` to its stem if the stem is common enough to be safe, and `removed` otherwise.
    Spans may overlap; for equal starts, identifiers follow `PATTERNS` order and terms come last.

    Texts without identifiers, including null and empty ones, have no spans and are left unchanged.
    Texts are never truncated. Duplicate rows get identical results; they all contribute to the
    probabilities but count as one text towards `min_texts`. The disclosure threshold is inclusive.
    """

    def add_placeholder(identifier: Column) -> Column:
        return identifier.withField(
            "replacement", F.format_string("[%s]", F.upper(identifier.kind))
        )

    with Staging(documents.sparkSession) as staging:
        texts = staging.pin(_texts_with_entities(documents))
        mentions = staging.pin(
            _filter_recurring_mentions(
                staging.pin(_extract_mentions(texts)), policy.min_texts
            )
        )
        terms = documents.select(
            F.explode(_extract_terms(text_or_empty())).alias("term")
        )
        terms = staging.pin(terms.groupBy("term").agg(F.count("*").alias("with_term")))
        total = documents.count()
        text_terms = _tile_term_occurrences(
            texts, mentions, terms.where(F.col("with_term") >= policy.min_texts)
        )
        cooccurrences = _meetings(
            staging.pin(text_terms), mentions, total, policy, staging
        )
        disclosures = _find_disclosures(cooccurrences, terms, total, policy, staging)
        sensitive_terms = staging.pin(
            salted_join(cooccurrences, disclosures, ["entity", "term"], ["digest"])
            .groupBy("digest", "term")
            .agg(F.bool_and("stem_is_safe").alias("stem_is_safe"))
        )
        spans = F.concat(
            F.transform("identifiers", add_placeholder), F.coalesce("terms", F.array())
        )
        redactions = texts.join(
            _find_term_spans(texts, sensitive_terms, policy.stem), "digest", "left"
        )
        redactions = save_result(
            redactions.select("digest", sort_by_start(spans).alias("spans")),
            "personal-data",
        )
    annotated = join_by_digest(documents, redactions).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    sanitised = replace_spans(
        F.col("text"), F.col("spans"), lambda redaction: redaction.replacement
    )
    return annotated.withColumn("sanitised_text", sanitised)
