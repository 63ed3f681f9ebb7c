"""Row-by-row reference implementation of the weekly pipeline in plain Python."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

from tests.support import read_table

PAGE_TABLES = {"core": "json_pages", "arxiv": "atom_pages"}


def tokens(title):
    normalized_chars = (
        char.lower() for char in (title or "") if char.isalpha() or char in "- "
    )
    return [token for token in re.split("[- ]", "".join(normalized_chars)) if token]


def grams(title, n, stop_words):
    words = tokens(title)
    ngrams = (words[start : start + n] for start in range(len(words) - n + 1))
    return [" ".join(ngram) for ngram in ngrams if stop_words.isdisjoint(ngram)]


def get_week_start(day):
    return day and day - timedelta(days=day.weekday())


def parse_date(text):
    try:
        return date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)[0])
    except (TypeError, ValueError):
        return None


def dedup_first_wins(candidates):
    """Deduplicate (seq, key, title) tuples by key or non-null title; return the accepted seqs."""
    seen_keys = set()
    seen_titles = set()
    accepted = []
    for seq, key, title in sorted(candidates):
        if key not in seen_keys and (title is None or title not in seen_titles):
            seen_keys.add(key)
            seen_titles.add(title)
            accepted.append(seq)
    return accepted


def _parse_json_records(body):
    page = json.loads(body)
    if not isinstance(page, dict) or not isinstance(page.get("results"), list):
        return None
    return [
        {
            **{
                field: result.get(field)
                for field in ("title", "doi", "publisher", "language")
            },
            "id": None if result.get("id") is None else str(result["id"]),
            "published": result.get("publishedDate"),
            "authors": [author["name"] for author in result.get("authors") or []],
            "journals": result.get("journals") or [],
        }
        for result in page["results"]
    ]


def _parse_atom_records(body):
    def get_text(parent, tag):
        return (parent.findtext("{*}" + tag) or "").strip() or None

    feed = ElementTree.fromstring(body)
    if feed.tag.split("}")[-1] != "feed":
        return None
    return [
        {
            **dict.fromkeys(("doi", "publisher", "language")),
            "id": (get_text(entry, "id") or "").split("/abs/")[-1] or None,
            "title": get_text(entry, "title"),
            "published": get_text(entry, "published"),
            "authors": [
                get_text(author, "name") for author in entry.findall("{*}author")
            ],
            "journals": [],
        }
        for entry in feed.findall("{*}entry")
    ]


def parse_page_records(page):
    """Return a page's records, or None if the request failed or the body is invalid."""
    if page["http_status"] != 200 or page["body"] is None:
        return None
    try:
        records = (
            _parse_json_records if page["api_name"] == "core" else _parse_atom_records
        )(page["body"])
    except (ValueError, ElementTree.ParseError):
        return None
    return records and [
        {
            **page,
            **record,
            "position": position,
            "published_date": parse_date(record["published"]),
        }
        for position, record in enumerate(records)
    ]


def is_declared_english(record):
    return record["language"] is None or record["language"].get("code") == "en"


def is_in_week(record):
    return get_week_start(record["published_date"]) == record["week"]


class ReferencePipeline:
    """Reference pipeline with an in-memory store seeded from a directory of input tables."""

    def __init__(self, data_dir):
        self.pages = [
            {
                **page,
                "api_name": source,
                "source_rank": rank,
                "week": get_week_start(page["run_date"]),
            }
            for rank, (source, table) in enumerate(PAGE_TABLES.items())
            for page in read_table(data_dir, table)
        ]
        self.lists = defaultdict(set)
        for entry in read_table(data_dir, "stop_words"):
            self.lists[entry["lang"]].add(entry["word"])
        self.stop_words = set().union(*self.lists.values())
        self.papers = read_table(data_dir, "stored_papers")
        self.keys = {(paper["api_name"], paper["api_id"]) for paper in self.papers}
        self.titles = {paper["title"] for paper in self.papers}
        self.author_rows = len(read_table(data_dir, "stored_authors"))
        self.journal_rows = len(read_table(data_dir, "stored_journals"))
        self.keywords = {
            (row["week_start_date"], row["word"]): (*row.values(), False)
            for row in read_table(data_dir, "stored_keywords")
        }

    def records(self, *order_by, **filters):
        """Return the records of pages matching the filters, sorted by the given page fields."""
        pages = [page for page in self.pages if filters.items() <= page.items()]
        pages.sort(
            key=lambda page: [
                page[field] for field in (*order_by, "source_rank", "page_id")
            ]
        )
        return [record for page in pages for record in parse_page_records(page) or []]

    def english_lead(self, title):
        scores = {
            lang: sum(t in words for t in tokens(title))
            for lang, words in self.lists.items()
        }
        return scores.pop("en", 0) - max(scores.values(), default=0)

    def is_english(self, record):
        title = record["title"]
        return (
            bool(re.search("[a-z]", "".join(tokens(title))))
            and self.english_lead(title) >= 0
        )

    def is_unstored(self, record):
        key = (record["api_name"], record["id"])
        return key not in self.keys and record["title"] not in self.titles

    def tests_passed(self, record):
        checks = [is_declared_english, is_in_week, self.is_english]
        checks += [lambda record: record["id"] is not None, self.is_unstored]
        return next(
            (i for i, check in enumerate(checks) if not check(record)), len(checks)
        )

    def load(self, records):
        accepted = []
        for record in records:
            if self.tests_passed(record) == 5:
                accepted.append(record)
                self.papers.append(record)
                self.keys.add((record["api_name"], record["id"]))
                self.titles.add(record["title"])
                self.author_rows += len(record["authors"])
                self.journal_rows += len(record["journals"])
        return accepted

    def gram_counts(self, week, n):
        titles = [
            p["title"]
            for p in self.papers
            if get_week_start(p["published_date"]) == week
        ]
        return Counter(
            ngram for title in titles for ngram in grams(title, n, self.stop_words)
        )

    def count_keywords(self, week, replace=False):
        if replace:
            self.keywords = {
                key: row for key, row in self.keywords.items() if key[0] != week
            }
        for n in (1, 2, 3):
            counts = self.gram_counts(week, n)
            for word in sorted(counts, key=lambda word: (-counts[word], word))[:200]:
                percentage = Decimal(100 * counts[word]) / counts.total()
                percentage = float(
                    percentage.quantize(Decimal("0.00001"), ROUND_HALF_UP)
                )
                self.keywords.setdefault(
                    (week, word), (week, n, word, counts[word], percentage, True)
                )

    def sizes(self):
        return {
            "paper": len(self.papers),
            "author": self.author_rows,
            "journal": self.journal_rows,
            "keyword": len(self.keywords),
        }
