"""Low-cardinality input tables with frequent key collisions, ties and nulls.

All titles, names and page bodies, including malformed ones, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

STOP_WORDS = [
    *(("en", word) for word in ["the", "of", "and", "this", "that", "a", "a", "don't"]),
    *(("fr", word) for word in ["de", "la", "ai", "a"]),
    *(("pt", word) for word in ["de", "em"]),
    ("de", "war"),
    ("ru", "и"),
]

WORDS = [
    *["graph", "Graph", "neural", "NEURAL", "network", "deep", "model", "self-made"]
    * 3,
    *["the", "of", "and", "A", "de", "la", "AI", "war", "и", "don't"],
    *[
        "3D",
        "and/or",
        "Bose–Einstein",
        "ΟΔΟΣ",
        "İki",
        "café",
        "数据",
        "𝑥",
        "ﬁeld",
        "🌱",
        "42",
    ],
    *[
        '"quoted"',
        "back\\slash",
        "a,b",
        "<i>&amp;",
        "tab\tbed",
        "line\r\nbreak",
        "--",
        "",
    ],
]
EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    "123",
    "Editorial",
    "Editorial",
    "EDITORIAL",
    "NaN",
    "\\N",
    "и данные",
]
AUTHOR_NAMES = [
    *[None, "", " ", "NaN", "NA", "Vale Data Consortium", "Vale Data Consortium"],
    *[
        "Orn, Ada",
        "Ada Orn",
        "Orn, A.",
        "ORN, ADA",
        "Orn, Ada ",
        "Éva Lund",
        "𝑥, Y.",
        "ﬁn, Z.",
    ],
    *(f"Name{number}, Given" for number in range(60)),
]
JOURNAL_NAMES = [
    None,
    "",
    "NaN",
    "Acta",
    "ACTA",
    "Éclat",
    "éclat",
    *(f"J{n}" for n in range(25)),
]
ISSNS = [
    None,
    None,
    "NaN",
    "",
    "0-0",
    "0012-3456",
    "123456",
    *(f"1000-{n}" for n in range(200)),
]
JOURNAL_IDENTIFIERS = [
    None,
    "issn:1",
    "eissn:2:3",
    "ISSN:4",
    "issn5",
    "urn:issn:7",
    "issn:",
    " issn: 8 ",
]
DOIS = (
    [None, "", "NaN"] * 20
    + ["10.1/É", "10.1/é"]
    + [f"10.1/{c}" for c in "abcdefgABCDEFG"]
)
PUBLISHERS = [None, "", "NaN", "nan", "(unknown)", "Press, Ltd.", " Press"]
SOURCES = ["core", "arxiv"]
BAD_DATES = [
    None,
    "",
    "2024",
    "2024-05",
    "2024-02-30T00:00:00",
    "2025-1-7",
    "n.d.",
    "0000-01-01",
]
PERCENTAGES = [
    None,
    float("nan"),
    float("inf"),
    -1.0,
    101.0,
    *(n / 7 for n in range(30)),
]

LAST_SUNDAY = date(2025, 1, 12)


class _RandomDataGenerator(random.Random):
    def some(self, factory, max_size=4):
        return (
            None
            if self.random() < 0.1
            else [factory() for _ in range(self.randint(0, max_size))]
        )

    def of(self, values):
        return lambda: self.choice(values)

    def day(self):
        return LAST_SUNDAY - timedelta(
            days=self.choice([*range(21), *range(35, 49), 70, 300])
        )

    def moment(self):
        return datetime(2025, 1, 10, 23, 30) + timedelta(hours=12 * self.randrange(9))

    def api_id(self):
        number = self.randrange(150)
        return self.choice(
            [f"{number}"] * 2 + [f"0{number}", f"a/{number // 3}v{number % 3}"]
        )

    def title(self):
        if self.random() < 0.15:
            return self.choice(EDGE_CASE_TITLES)
        title_rng = random.Random(self.randrange(400))
        return " ".join(title_rng.choices(WORDS, k=title_rng.randint(1, 9)))

    def published(self, day):
        if self.random() < 0.1:
            return self.choice(BAD_DATES)
        return f"{day}{self.choice(['', 'T23:30:00-05:00', 'T00:15:00+09:00', 'T23:59:59Z'])}"

    def work(self, day):
        def make_identifier():
            return {
                "identifier": self.choice(DOIS),
                "type": self.choice(["DOI", "doi", None]),
            }

        def make_journal():
            return {
                "title": self.choice(JOURNAL_NAMES),
                "identifiers": self.some(self.of(JOURNAL_IDENTIFIERS)),
            }

        return {
            "id": self.api_id() if self.random() > 0.05 else None,
            "title": self.title(),
            "doi": self.choice(DOIS),
            "published": self.published(day),
            "publisher": self.choice(PUBLISHERS),
            "authors": self.some(self.of(AUTHOR_NAMES)),
            "identifiers": self.some(
                lambda: self.choice([make_identifier(), make_identifier(), None])
            ),
            "journals": self.some(
                lambda: self.choice([make_journal(), make_journal(), None]), 2
            ),
        }

    def json_body(self, works):
        results = [
            {
                **work,
                "id": work["id"] and self.randrange(150),
                "publishedDate": work["published"],
                "authors": work["authors"]
                and [{"name": name} for name in work["authors"]],
                "language": self.choice(
                    [None, {"code": "en"}] * 4 + [{}, {"code": "EN"}]
                ),
            }
            for work in works
        ]
        return json.dumps({"results": results}, ensure_ascii=self.random() < 0.5)

    def atom_body(self, works):
        def render_element(tag, text):
            return "" if text is None else f"<{tag}>{escape(text)}</{tag}>"

        entries = (
            render_element("id", work["id"] and f"http://feed.example/abs/{work['id']}")
            + render_element("title", work["title"])
            + render_element("published", work["published"])
            + "".join(
                f"<author>{render_element('name', name)}</author>"
                for name in work["authors"] or []
            )
            for work in works
        )
        entries_xml = "\n".join(f"<entry>{entry}</entry>" for entry in entries)
        return f'<?xml version="1.0"?>\n<feed xmlns="urn:x"><id>own</id>{entries_xml}</feed>\n'

    def pages(self, make_body):
        for page_id in self.sample(range(1000), 40):
            run_date = self.day()
            days = [
                run_date - timedelta(self.randint(0, 2))
                for _ in range(self.randint(0, 8))
            ]
            body = make_body([self.work(day) for day in days])
            body = self.choice(
                [body] * 20 + [None, "", body[:-9], body + "x", body * 2, "<html/>"]
            )
            yield page_id, run_date, self.moment(), self.choice(
                [200] * 15 + [500, None]
            ), body


def tables(seed=5):
    generator = _RandomDataGenerator(seed)

    def make_key():
        return generator.choice(SOURCES), generator.api_id()

    keys = sorted({make_key() for _ in range(160)})
    papers = [
        (
            *key,
            generator.title(),
            generator.choice(DOIS),
            generator.choice([generator.day()] * 9 + [None]),
        )
        + (generator.choice(PUBLISHERS),)
        for key in keys
    ]
    parent_keys = keys + [make_key() for _ in range(30)]
    weeks = [
        LAST_SUNDAY - timedelta(days=days) for days in (6, 13, 18, 20, 27, 41, 48, 405)
    ]
    words = [
        "graph",
        "neural",
        "model",
        "ai",
        "graph neural",
        "the graph",
        "deep deep",
        "a b c",
    ]
    return {
        "json_pages": list(generator.pages(generator.json_body)),
        "atom_pages": list(generator.pages(generator.atom_body)),
        "staged_works": [
            {
                "seq": seq,
                "api_name": generator.choice(SOURCES),
                "staged_at": generator.moment(),
            }
            | generator.work(generator.day())
            for seq in generator.sample(range(-100, 5000), 500)
        ],
        "stored_papers": papers,
        "stored_authors": [
            (*generator.choice(parent_keys), generator.choice(AUTHOR_NAMES))
            for _ in range(450)
        ],
        "stored_journals": [
            (
                *generator.choice(parent_keys),
                generator.choice(ISSNS),
                generator.choice(JOURNAL_NAMES),
            )
            for _ in range(70)
        ]
        * 2,
        "stored_keywords": [
            (
                week,
                len(word.split()),
                word,
                generator.randint(1, 4),
                generator.choice(PERCENTAGES),
            )
            for week in weeks
            for word in generator.sample(words, 6)
        ],
        "paper_removals": [
            (
                *generator.choice([*parent_keys, (None, "1"), ("core", None)]),
                generator.moment(),
            )
            for _ in range(90)
        ],
        "labelled_titles": [
            (
                title_id,
                generator.title(),
                generator.choice(["en", "en", "fr", None]),
                generator.randrange(3),
            )
            for title_id in range(60)
        ],
        "stop_words": STOP_WORDS,
    }
