import os
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from papertrends import schemas
from papertrends.functions import dates
from papertrends.functions.identifiers import entry_id, journal_issn
from papertrends.operators.flatten import author_rows, journal_rows, with_paper_columns
from papertrends.sources import files
from papertrends.sources.pages import tag_with_source, explode_page_records, parse_pages
from papertrends.sources.responses import read_page_files
from papertrends.sources.tables import InputTables
from tests.support import assert_same_rows, make_df, collect_tuples

# All page bodies, including the malformed ones, are synthetic test data.
JSON_RECORD_COUNTS = {
    '{"results": []}': 0,
    ' {"more": {"results": 1}, "results": [{"id": 1, "x": [2]}, null]}\n': 2,
    '{"results": [{"id": 1}, {"id": 2': None,
    '{"results": [{"id": 1}]} trailing': None,
    '{"results": [{"id": 1}]}]}': None,
    '{"results": []}, {"results": []}': None,
    '[{"results": []}]': None,
    "{'results': []}": None,
    '{"results": [{"id": NaN}]}': None,
    '{"results": [{"authors": "nobody"}]}': None,
    '{"results": [{"id": 1}]}], "x": [1': None,
    '{"results": [{"id": "abc"}]}': None,
    '{"results": [{"id": 1, "title": {"a": 1}}]}': None,
    '{"results": [{"id": 1, "title": "{\\"a\\": 1}", "doi": null, "journals": [null, {}]}]}': 1,
    '{"results": [{"journals": [{}, {"identifiers": ["issn:1", ["issn:2"]]}]}]}': None,
    '{"results": [{"id": 1}], "seal": {"of": "its own"}}': 1,
    '{"results": [7]}': None,
    '{"results": {"id": 1}}': None,
    '{"results": null}': None,
    "null": None,
    "": None,
}
ATOM_RECORD_COUNTS = {
    "<feed/>": 0,
    "<?xml version='1.0'?><!-- a --><!DOCTYPE feed>\n<feed><entry/></feed> <!-- b -->\n": 1,
    "<feed xmlns='urn:any'><entry/><title>own</title><entry>text</entry></feed>": 2,
    "<feed><other><entry/></other></feed>": 0,
    "<feed><Entry/><entry/><ENTRY></ENTRY></feed>": 1,
    "<!DOCTYPE feed [<!ENTITY two '<entry/><entry/>'>]><feed>&two;</feed>": 2,
    f"<!DOCTYPE feed [<!ENTITY most '{'<entry/>' * 125}'>]><feed>&most;</feed>": 125,
    f"<!DOCTYPE feed [<!ENTITY more '{'<entry/>' * 126}'>]><feed>&more;</feed>": None,
    "<!DOCTYPE feed [<!ENTITY far SYSTEM 'file:///nowhere'>]><feed>&far;</feed>": None,
    "<feed><entry/></feed><seal>true</seal></page><feed/>": None,
    "<feed><entry/><entry>": None,
    "<feed><entry/></feed> trailing": None,
    "<feed><entry/></feed><feed/>": None,
    "<feed/><other/>": None,
    "<feed><entry><title>a & b</title></entry></feed>": None,
    "<feed><entry><title>a</titel></entry></feed>": None,
    "<feeds><entry/></feeds>": None,
    "<html><feed><entry/></feed></html>": None,
    " <?xml version='1.0'?><feed/>": None,
    "": None,
}


def pages(spark, api_name, bodies):
    rows = [
        (page_id, date.min, datetime(2025, 1, 1), 200, body)
        for page_id, body in enumerate(bodies)
    ]
    return tag_with_source(make_df(spark, rows, schemas.PAGE_SCHEMA), api_name)


def apply_column_function(spark, values, data_type, function):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in collect_tuples(df, function("value"))]


@pytest.mark.parametrize(
    ("api_name", "expected"),
    [("core", JSON_RECORD_COUNTS), ("arxiv", ATOM_RECORD_COUNTS)],
)
def test_page_is_fully_parsed_or_rejected(spark, api_name, expected):
    parsed = parse_pages(pages(spark, api_name, expected))
    assert dict(parsed.selectExpr("body", "array_size(records)").collect()) == expected


def test_entry_text_is_decoded_and_trimmed(spark):
    body = """<feed xmlns:x="urn:x"><entry>
        <id> http://feed.example/abs/hep-th/9901001v2 </id><x:title>other</x:title>
        <title type="text"> Caf&#233; &amp;\n  <![CDATA[<b>]]> </title><published> </published>
        <author><name>Ada Orn</name><x:affiliation>Vale</x:affiliation></author><author/>
    </entry></feed>"""
    entries = explode_page_records(pages(spark, "arxiv", [body]))
    assert collect_tuples(
        entries, "id", "title", "published", "authors", "journals"
    ) == [("hep-th/9901001v2", "Café &\n  <b>", None, ["Ada Orn", None], [])]


def test_xml_tags_are_case_sensitive_and_internal_entities_are_expanded(spark):
    body = """<!DOCTYPE feed [<!ENTITY lab "$1 &amp; Vale's \\">]><feed><entry>
        <title>&lab; <![CDATA[<Title>&lab;]]> &lab;</title><Title>no</Title>
    </entry></feed>"""
    (title,) = collect_tuples(
        explode_page_records(pages(spark, "arxiv", [body])), "title"
    )
    assert title == ("$1 & Vale's \\ <Title>&lab; $1 & Vale's \\",)


def test_large_numeric_id_is_parsed_without_precision_loss(spark):
    records = explode_page_records(
        pages(spark, "core", ['{"results": [{"id": 123456789012345678901234}]}'])
    )
    assert collect_tuples(records, "id", "title") == [
        ("123456789012345678901234", None)
    ]


def test_saved_responses_are_read_as_pages(spark, tmp_path):
    response_path = tmp_path / "run_date=2025-01-12" / "007.json"
    response_path.parent.mkdir()
    response_path.write_text('{"results":\n [{"id": 1}, {"id": 2}]}')
    os.utime(response_path, (86_400, 86_400))
    records = explode_page_records(read_page_files(spark, str(tmp_path), "core"))
    assert collect_tuples(records, "page_id", "run_date", "fetched_at", "id") == [
        (7, date(2025, 1, 12), datetime(1970, 1, 2), api_id) for api_id in "12"
    ]


def test_work_flattens_into_paper_author_and_journal_rows(spark):
    work = {
        "id": "1",
        "title": "Paper 1",
        "doi": "doi1",
        "published": "2023-01-01",
        "publisher": "Publisher 1",
        "authors": ["Author 1", "Author 2"],
        "journals": [{"identifiers": ["issn:123456"], "title": "Journal 1"}],
    }
    works = with_paper_columns(make_df(spark, [work], schemas.WORK_SCHEMA))
    assert collect_tuples(
        works, "api_id", "title", "doi", "published_date", "publisher"
    ) == [("1", "Paper 1", "doi1", date(2023, 1, 1), "Publisher 1")]
    assert collect_tuples(author_rows(works), "api_id", "name") == [
        ("1", "Author 1"),
        ("1", "Author 2"),
    ]
    assert collect_tuples(journal_rows(works), "api_id", "issn", "name") == [
        ("1", "123456", "Journal 1")
    ]


def test_null_doi_falls_back_to_last_doi_identifier(spark):
    identifiers = [("a", "DOI"), ("b", "DOI"), ("c", "doi")]
    works = [
        {"doi": None, "identifiers": identifiers},
        {"doi": "", "identifiers": identifiers},
        {},
    ]
    dois = collect_tuples(
        with_paper_columns(make_df(spark, works, schemas.WORK_SCHEMA)), "doi"
    )
    assert dois == [("b",), ("",), (None,)]


def test_issn_and_entry_id_extraction(spark):
    identifiers = [
        ["issn:1", "x", "eissn:2:3", "ISSN:4", None],
        ["issn:1", "issn2"],
        ["issn:"],
        [],
        None,
    ]
    assert apply_column_function(spark, identifiers, "array<string>", journal_issn) == [
        "2",
        None,
        "",
        None,
        None,
    ]
    urls = ["x/abs/a/abs/b/1v2", "plain", "x/abs/", None]
    assert apply_column_function(spark, urls, "string", entry_id) == [
        "b/1v2",
        "plain",
        "",
        None,
    ]


def test_published_date_is_parsed_strictly_without_timezone_conversion(spark):
    valid = ["2023-11-08", "2023-11-08T23:02:23Z", "2023-11-08T00:15:00+09:00"]
    invalid = ["2023", "2023-11", "2023-02-30", "2023-1-8 x", " 2023-11-08", "", None]
    expected = [date(2023, 11, 8)] * len(valid) + [None] * len(invalid)
    assert (
        apply_column_function(spark, valid + invalid, "string", dates.published_date)
        == expected
    )


def test_weeks_run_monday_to_sunday_and_previous_month_crosses_year_boundary(spark):
    sunday = date(2024, 1, 7)
    monday = date(2024, 1, 8)
    assert apply_column_function(spark, [sunday, monday], "date", dates.week_start) == [
        date(2024, 1, 1),
        monday,
    ]
    assert apply_column_function(spark, [sunday, monday], "date", dates.week_end) == [
        sunday,
        date(2024, 1, 14),
    ]
    assert apply_column_function(spark, [monday], "date", dates.previous_month) == [
        date(2023, 12, 1)
    ]
    for day in ("2024-01-03", sunday):
        assert dates.week_bounds(day) == (date(2024, 1, 1), sunday)


def test_works_json_round_trip_preserves_arrays(spark, awkward_dir, tmp_path):
    works = InputTables(spark, awkward_dir).works
    output_dir = str(tmp_path / "works")
    files.write_works_json(works, output_dir)
    assert (
        files.read_works_json(spark, output_dir).sort("seq").collect()
        == works.sort("seq").collect()
    )


CELLS = (
    st.none()
    | st.sampled_from(["NA", "NaN", "\\N", "007"])
    | st.text('a,"\\\r\n\t #\0é🌱')
)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.tuples(CELLS, CELLS, CELLS), min_size=20, max_size=60))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    schema = "a string, b string, c string"
    output_dir = str(tmp_path_factory.mktemp("csv") / "rows")
    files.write_csv(make_df(spark, rows, schema), output_dir)
    assert_same_rows(files.read_csv(spark, output_dir, schema).collect(), rows)
