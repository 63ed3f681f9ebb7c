import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from papertrends.llm import decontamination, queries
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    TextGenerator,
    force_large_input_paths,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    lower,
    sha256,
    write_corpus,
)
from tests.support import assert_same_rows, make_df

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def reference_contamination(documents, benchmark):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in documents:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), len(matched_ids), sha256(
            sorted(matched_ids)
        ), bool(matched_positions)


def test_finds_all_matching_windows_with_ties_and_short_items(
    spark, tmp_path, monkeypatch
):
    force_large_input_paths(monkeypatch)
    rng = random.Random(1)

    def generate_text(count):
        words = rng.choices(["a", "B", "É", "é", "7"], [20, 20, 1, 1, 1], k=count)
        return "".join(word + rng.choice([" ", "_", ", ", "\n"]) for word in words)

    benchmark = [(i, generate_text(5 + i % 12)) for i in range(40)]
    benchmark += [
        (40, "a " * 12),
        (41, "É 7"),
        (42, "7é7"),
        (43, "é é a"),
        (44, None),
        (45, "?"),
    ]
    documents = [(i, generate_text(i % 70)) for i in range(200)] + [
        (200, "a " * 40),
        (201, "(7é7)"),
    ]
    documents += [
        (202, f"{TextGenerator(1).text(20_000)} {benchmark[9][1]}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    data_dir = write_corpus(tmp_path, documents=documents * 2, benchmark=benchmark * 2)
    actual = queries.benchmark_contamination(spark, data_dir).collect()
    assert_same_rows(actual, reference_contamination(documents * 2, benchmark))


def test_winnowing_keeps_about_a_third_of_ngrams(spark):
    words = F.split(F.lit(TextGenerator(2).text(3_000)), " ")
    (fingerprint_count,) = (
        spark.range(1).select(F.size(decontamination.winnow(words, 10))).first()
    )
    assert 900 < fingerprint_count < 1_100


def test_marks_matched_spans_and_drops_contaminated_documents(spark):
    item_text = TextGenerator(3).text(14)
    contaminated_doc = (1, f"x {item_text} y z {item_text[7:]}")
    documents_df = make_df_with_colliding_columns(
        spark, [contaminated_doc, *EDGE_CASE_DOCUMENTS], "spans", "n_hit", "item_id"
    )
    benchmark_df = make_df_with_colliding_columns(
        spark, [(5, item_text), (None, "Z")], "doc_id", schema=BENCHMARK_ITEM_SCHEMA
    )
    rows = decontamination.mark_contamination(documents_df, benchmark_df).collect()
    assert_extra_columns_preserved(rows)
    assert [(r.spans, r.item_ids) for r in rows if r.n_hit] == [
        ([(1, 15), (16, 30)], [5])
    ]
    clean_df = decontamination.decontaminate(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert_same_rows([row[:2] for row in clean_df.collect()], EDGE_CASE_DOCUMENTS)


def test_empty_tables(spark):
    documents_df = make_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)
    benchmark_df = make_df(spark, [(1, "row")], BENCHMARK_ITEM_SCHEMA)
    assert (
        decontamination.mark_contamination(
            documents_df.limit(0), benchmark_df
        ).collect()
        == []
    )
    clean_df = decontamination.decontaminate(documents_df, benchmark_df.limit(0))
    assert_same_rows(clean_df.collect(), EDGE_CASE_DOCUMENTS)
