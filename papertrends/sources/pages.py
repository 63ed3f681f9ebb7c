"""Parse raw API responses (JSON search pages and Atom feeds) into a common record schema.

Parsing is all-or-nothing per page. Failed, truncated or unexpected responses yield no records and
never fail the job. To guard against XML entity expansion, the same applies to feeds that use a
custom entity that is nested or longer than `MAX_ENTITY_CHARACTERS`.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papertrends.functions.identifiers import entry_id
from papertrends.schemas import (
    ATOM_SOURCE,
    IDENTIFIERS_TYPE,
    JOURNALS_TYPE,
    JSON_SOURCE,
)

HTTP_OK = 200
MAX_ENTITY_CHARACTERS = 1_000

_LANGUAGE_TYPE = "struct<code: string>"
# Parse scalars as variants, since Spark would coerce any JSON value to a string.
_HIT_TYPE = (
    "struct<id: variant, title: variant, doi: variant, publishedDate: variant, publisher: variant, "
    "language: struct<code: variant>, authors: array<struct<name: variant>>, "
    "identifiers: array<struct<identifier: variant, type: variant>>, "
    "journals: array<struct<title: variant, identifiers: array<variant>>>>"
)
_ENTRY_TYPE = "struct<id: string, title: string, published: string, author: array<struct<name: string>>>"
_HIT_TEXT_FIELDS_SQL = """
    flatten(array_compact(concat(
        array(array(hit.title, hit.doi, hit.publishedDate, hit.publisher, hit.language.code),
              hit.authors.name, hit.identifiers.identifier, hit.identifiers.type,
              hit.journals.title),
        coalesce(hit.journals.identifiers, array()))))
"""
_TYPE_MISMATCH_SQL = f"""
    (schema_of_variant(hit.id) NOT RLIKE '^(BIGINT|DECIMAL|DOUBLE|VOID)'
     OR exists({_HIT_TEXT_FIELDS_SQL}, text -> schema_of_variant(text) NOT IN ('STRING', 'VOID'))) IS TRUE
"""

# Spark's parsers ignore trailing content after the first document. Each body is therefore wrapped
# in an envelope ending with a sentinel, which the parser reaches only if the body is well-formed.
# The sentinel is random, so a body cannot forge it and close the envelope early.
_SENTINEL = uuid.uuid4().hex
_JSON_PARTS_TYPE = f"array<struct<results: array<{_HIT_TYPE}>, seal: string>>"
_JSON_ENVELOPE_SCHEMA = f"parts_{_SENTINEL} {_JSON_PARTS_TYPE}, _corrupt_record string"
_ATOM_ENVELOPE_SCHEMA = f"feed array<struct<entry: array<{_ENTRY_TYPE}>>>, seal string, _corrupt_record string"

_PARSER_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
_JSON_OPTIONS = {
    **_PARSER_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_XML_OPTIONS = {
    **_PARSER_OPTIONS,
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "true",
}

# XML allows whitespace, comments and processing instructions around the root element.
_XML_MISC = r"(?:\s++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"
_XML_DOCTYPE = r"<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>"
_XML_DECLARATION = r"\x{FEFF}?(?:<\?xml\s.*?\?>)?"
_XML_PROLOG = rf"(?s)\A{_XML_DECLARATION}{_XML_MISC}(?:{_XML_DOCTYPE}{_XML_MISC})?"
_FEED_START = r"\A<feed[\s/>]"
_FEED_END = rf"(?s)<(?:/feed\s*|feed[^<]*/)>{_XML_MISC}\z"
# Spark matches element names case-insensitively, but in XML <Title> is just an unknown element.
_KNOWN_TAG_NAME = r"(?:feed|entry|id|title|published|author|name)(?=[\s/>])"
_WRONG_CASE_TAG = rf"</?(?!{_KNOWN_TAG_NAME})(?i:{_KNOWN_TAG_NAME})"
# A short internal entity that references no other declared entity, so it is safe to expand.
_ENTITY_CHARACTER = r"(?!\2)[^&%]|&(?:#\w+|amp|lt|gt|quot|apos);"
_ENTITY_VALUE = rf"(?:{_ENTITY_CHARACTER}){{0,{MAX_ENTITY_CHARACTERS}}}+"
_SIMPLE_ENTITY = rf"""<!ENTITY\s+([\w-]+)\s+(["'])({_ENTITY_VALUE})\2\s*>"""


def tag_with_source(pages: DataFrame, api_name: str) -> DataFrame:
    """Add the `api_name` column, which determines how each page is parsed."""
    return pages.select(F.lit(api_name).alias("api_name"), "*")


def _parse_json_envelope(body: Column) -> Column:
    wrapped = F.concat(
        F.lit(f'{{"parts_{_SENTINEL}": ['),
        body,
        F.lit(f', {{"seal": "{_SENTINEL}"}}]}}'),
    )
    return F.from_json(wrapped, _JSON_ENVELOPE_SCHEMA, _JSON_OPTIONS)


def _replace_in_markup(xml: Column, target: Column, replacement: Column) -> Column:
    """Replace `target` outside CDATA and comments. It must start with < or & and is capture group 2."""
    skip_pattern = r"(?s)\G((?:[^<&]++|<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)|(?!"
    pattern = F.concat(
        F.lit(skip_pattern), target, F.lit(").)*+)("), target, F.lit(")")
    )
    return F.regexp_replace(xml, pattern, F.concat(F.lit("$1"), replacement))


def _extract_xml_root(body: Column) -> Column:
    """Strip the XML prolog, expand simple internal entities and rename wrong-case tags."""

    def expand_entity(xml: Column, declaration: Column) -> Column:
        name, value = (
            F.regexp_extract(declaration, _SIMPLE_ENTITY, group) for group in (1, 3)
        )
        escaped_value = F.regexp_replace(value, "(?s).", r"\\$0")
        return _replace_in_markup(
            xml, F.concat(F.lit("&"), name, F.lit(";")), escaped_value
        )

    prolog = F.regexp_extract(body, _XML_PROLOG, 0)
    entities = F.regexp_extract_all(prolog, F.lit(_SIMPLE_ENTITY), 0)
    root = F.aggregate(entities, F.regexp_replace(body, _XML_PROLOG, ""), expand_entity)
    return _replace_in_markup(root, F.lit(_WRONG_CASE_TAG), F.lit("$2_"))


def _parse_atom_envelope(root: Column) -> Column:
    wrapped = F.concat(F.lit("<page>"), root, F.lit(f"<seal>{_SENTINEL}</seal></page>"))
    is_feed = root.rlike(_FEED_START) & root.rlike(_FEED_END)
    return F.from_xml(F.when(is_feed, wrapped), _ATOM_ENVELOPE_SCHEMA, _XML_OPTIONS)


def _hit_to_record(hit: Column) -> Column:
    return F.struct(
        hit["id"].alias("id"),
        hit["title"].alias("title"),
        hit["doi"].alias("doi"),
        hit["publishedDate"].alias("published"),
        hit["publisher"].alias("publisher"),
        hit["language"].alias("language"),
        hit["authors"]["name"].alias("authors"),
        hit["identifiers"].alias("identifiers"),
        hit["journals"].alias("journals"),
    )


def _get_element_text(element: Column) -> Column:
    return F.nullif(element, F.lit(""))


def _entry_to_record(entry: Column) -> Column:
    return F.struct(
        entry_id(_get_element_text(entry["id"])).alias("id"),
        _get_element_text(entry["title"]).alias("title"),
        F.lit(None).cast("string").alias("doi"),
        _get_element_text(entry["published"]).alias("published"),
        F.lit(None).cast("string").alias("publisher"),
        F.lit(None).cast(_LANGUAGE_TYPE).alias("language"),
        F.transform(entry["author"]["name"], _get_element_text).alias("authors"),
        F.array().cast(IDENTIFIERS_TYPE).alias("identifiers"),
        F.array().cast(JOURNALS_TYPE).alias("journals"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add a `records` column with each page's JSON hits or Atom entries, or null for invalid pages.

    Pages that are already parsed are returned unchanged.
    """
    if "records" in pages.columns:
        return pages

    def get_source_body(api_name: str) -> Column:
        return F.expr(
            f"if(api_name = '{api_name}' AND http_status = {HTTP_OK}, body, NULL)"
        )

    parts_field = f"json.parts_{_SENTINEL}"
    is_valid_json = F.expr(
        f"json._corrupt_record IS NULL AND get({parts_field}, 1).seal = '{_SENTINEL}'"
        f" AND NOT exists(get({parts_field}, 0).results, hit -> {_TYPE_MISMATCH_SQL})"
    )
    is_valid_feed = F.expr(
        f"atom._corrupt_record IS NULL AND atom.seal = '{_SENTINEL}' AND array_size(atom.feed) = 1"
    )
    hits = F.expr(f"{parts_field}[0].results").cast(
        f"array<{_HIT_TYPE.replace('variant', 'string')}>"
    )
    entries = F.expr("coalesce(atom.feed[0].entry, array())")
    records = F.coalesce(
        F.when(is_valid_json, F.transform(hits, _hit_to_record)),
        F.when(is_valid_feed, F.transform(entries, _entry_to_record)),
    )
    return (
        pages.withColumn("xml_root", _extract_xml_root(get_source_body(ATOM_SOURCE)))
        .withColumn("atom", _parse_atom_envelope(F.col("xml_root")))
        .withColumn("json", _parse_json_envelope(get_source_body(JSON_SOURCE)))
        .select(*pages.columns, records.alias("records"))
    )


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per hit or entry, with its `position` in the page."""
    page_columns = ["api_name", "page_id", "run_date", "fetched_at"]
    # For an inner explode the optimizer adds a non-empty filter, which would parse each page again.
    return (
        parse_pages(pages)
        .select(
            *page_columns, F.posexplode_outer("records").alias("position", "record")
        )
        .where("position IS NOT NULL")
        .select(*page_columns, "position", "record.*")
    )
