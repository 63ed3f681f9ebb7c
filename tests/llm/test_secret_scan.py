"""All credentials in these tests are fake."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from papertrends.llm import queries, secret_scan
from papertrends.llm.assignments import ASSIGNMENT_MARKERS, find_secret_spans
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    make_df_with_colliding_columns,
    expected_span_report,
    write_corpus,
)
from tests.support import assert_same_rows, make_df

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
FRAGMENTS = [
    *" :='\"😀\n",
    "Token",
    "token=",
    "toKen:",
    "API_KEY",
    "AKIA",
    "01234567",
    "abcdef0123",
]


def reference_secret_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        ('db_pwd = "Zx9!kq#Lm2"', ["Zx9!kq#Lm2"]),
        ("const clientSecret: string = `Zx9kqLm2Rt`;", ["Zx9kqLm2Rt"]),
        ('{"user": "ada", "signingKey": "Zx9\\"kqLm2"}', ['Zx9\\"kqLm2']),
        ("db:\n  passphrase: Zx9k+Lm2Rt==\n  host: db1.example", ["Zx9k+Lm2Rt=="]),
        ("it's <credentials>Zx9kqLm2Rt</credentials>", ["Zx9kqLm2Rt"]),
        ("$conf = ['auth' => 'Zx9kqLm2Rt'];", ["Zx9kqLm2Rt"]),
        ('a = "Zx9kqLm2Rt"\nb = a\nconnect(password=b)', ["Zx9kqLm2Rt"]),
        (
            'a := "Zx9kq"\nb := "Lm2Rt"\napiKey := a + b + "7w"',
            ["Zx9kq", "Lm2Rt", "7w"],
        ),
        ('X=Zx9kqLm2Rt\nexport AUTHORIZATION="Bearer ${X}"', ["Zx9kqLm2Rt"]),
        ('private_key = """Zx9kq\nLm2Rt"""', ["Zx9kq\nLm2Rt"]),
        (
            "Run this:\n```python\nconf['pwd'] = 'Zx9kqLm2Rt'\n```\nIt's easy.",
            ["Zx9kqLm2Rt"],
        ),
        ('link = "Server=db1;Pwd=Zx9kqLm2Rt;Port=1"', ["Zx9kqLm2Rt"]),
        ('secret = (\n    "Zx9kqLm2Rt"\n)', ["Zx9kqLm2Rt"]),
        ("url: sql://ada:Zx9kqLm2Rt@db.example:5/a", ["Zx9kqLm2Rt"]),
        (
            '#define SIGNING_KEY "Zx9kqLm2Rt"\n#define TITLE "Ab3dEf7hIj"',
            ["Zx9kqLm2Rt"],
        ),
        ("FROM base\nENV DB_PASSWORD Zx9kqLm2Rt\nENV PORT 5432", ["Zx9kqLm2Rt"]),
        ('props.put("db.password", "Zx9kqLm2Rt");', ["Zx9kqLm2Rt"]),
        ("define('DB_PASSWORD', 'Zx9kqLm2Rt');", ["Zx9kqLm2Rt"]),
        (
            'source.setUser("Ab3dEf7hIj"); source.setPassword("Zx9kqLm2Rt");',
            ["Zx9kqLm2Rt"],
        ),
        ('builder().withSecret("Zx9kqLm2Rt").build()', ["Zx9kqLm2Rt"]),
        ('x = os.getenv("DB_PASSWORD", "Zx9kqLm2Rt")', ["Zx9kqLm2Rt"]),
        ('pwd = os.getenv("PW", "Zx9kqLm2Rt")', ["Zx9kqLm2Rt"]),
        ('const secret = process.env.JWT || "Zx9kqLm2Rt";', ["Zx9kqLm2Rt"]),
        ("pwd = os.environ.get('PW') or 'Zx9kqLm2Rt'", ["Zx9kqLm2Rt"]),
        ("PASSPHRASE=${GIVEN:-Zx9kqLm2Rt}", ["Zx9kqLm2Rt"]),
        ('<add key="DatabasePassword" value="Zx9kqLm2Rt"/>', ["Zx9kqLm2Rt"]),
        ("env:\n- name: DB_PASSWORD\n  value: Zx9kqLm2Rt", ["Zx9kqLm2Rt"]),
        ("private_key: |\n  Zx9kq\n  Lm2Rt\nhost: db1", ["Zx9kq\n  Lm2Rt"]),
        ('secret = (\n    "Zx9kq"\n    "Lm2Rt"\n)', ["Zx9kq", "Lm2Rt"]),
        (
            'def run():\n    connect(password=MAGIC_2)\nMAGIC_2 = "Zx9kqLm2Rt"',
            ["Zx9kqLm2Rt"],
        ),
        ('<add key="ConnectionTimeout" value="Zx9kqLm2Rt"/>', []),
        ('columns("password", "created_at"); print("token", "Zx9kqLm2Rt")', []),
        ('a = "Zx9kqLm2Rt"\na = read()\npassword = a', []),
        (
            'title = "Zx9kqLm2Rt"; token_url = "https://a.example/x1"; public_key = "Zx9kqLm2Rt"',
            [],
        ),
        (
            'password = "<your password>"; secret = "${VAULT_ENTRY}"; pwd = "xxxxxxxxxxxx"',
            [],
        ),
        (
            'password = os.environ["PW"]; token = settings.api_token; if pwd == "Zx9kqLm2Rt"',
            [],
        ),
        ("The secret: patience. The key: practice.", []),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, secrets):
    assert [text[start:end] for _, start, end in find_secret_spans(text)] == secrets
    assert not secrets or any(marker in text for marker in ASSIGNMENT_MARKERS)


@pytest.mark.parametrize("seed", range(20))
def test_detects_only_literals_propagated_to_sensitive_names_in_generated_programs(
    seed,
):
    rng = random.Random(seed)
    lines = []
    literals_by_var = {}
    expected = set()
    for _ in range(40):
        name = f"v{rng.randrange(8)}"
        defined_vars = sorted(literals_by_var)
        roll = rng.random()
        if roll < 0.4 or not defined_vars:
            literal = "Zx9" + "".join(rng.sample("kqLmRtwHbN", 7))
            lines.append(f'{name} = "{literal}"')
            literals_by_var[name] = {literal}
        elif roll < 0.9:
            operands = rng.choices(defined_vars, k=rng.randint(1, 2))
            lines.append(f"{name} = {' + '.join(operands)}")
            literals_by_var[name] = set().union(*map(literals_by_var.get, operands))
        else:
            secret_var = rng.choice(defined_vars)
            lines.append(
                rng.choice(["db_password = {}", "login(api_key={})"]).format(secret_var)
            )
            expected |= literals_by_var[secret_var]
    program = "\n".join(lines)
    assert {
        program[start:end] for _, start, end in find_secret_spans(program)
    } == expected


@pytest.mark.parametrize(
    "unit", ["a.", "a=b(", "a=b[", "set", "a: |\n ", "a=('b' ", "$a."]
)
def test_scales_to_long_runs_of_incomplete_code(unit):
    assert find_secret_spans(unit * 20_000) == []


def test_repeated_concatenation_avoids_exponential_blowup():
    concatenations = "".join(f"v{i + 1} = v{i} + v{i}\n" for i in range(5_000))
    assert find_secret_spans(f'v0 = "Zx9k"\n{concatenations}secret = v5000') == [
        ("constant", 6, 10)
    ]


@given(
    st.lists(st.sampled_from([*"=:+\"'`${}<>/\\ \n.(é", "pwd", "a", "Zx9kqLm2Rt"])).map(
        "".join
    )
)
def test_spans_are_in_bounds_for_arbitrary_text(text):
    assert all(
        0 <= start < end <= len(text) for _, start, end in find_secret_spans(text)
    )


def test_pattern_spans_match_reference_regexes(spark, tmp_path):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=25)) for seed in range(1_000)
    ]
    texts += ["f" * 500_000, "😀 token=abcdef " * 5_000, "token" + " " * 100_000 + "'="]
    documents = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    rows = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    expected = [
        expected_span_report(doc_id, reference_secret_spans(text), list(RULES))
        for doc_id, text in documents
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(
        any(row[column] for row in rows) for column in ("n_assign", "n_access", "n_hex")
    )


def test_masks_secrets_and_leaves_other_rows_unchanged(spark):
    doc_with_secrets = (1, f'😀 x = "Zx9kqLm2Rt"\npwd = x\ntoken = "{"0a1b" * 8}" end')
    documents = make_df_with_colliding_columns(
        spark, [doc_with_secrets, *EDGE_CASE_DOCUMENTS], "spans", "masked_text"
    )
    expected = [(1, '😀 x = "[SECRET]"\npwd = x\n[SECRET]" end'), *EDGE_CASE_DOCUMENTS]
    scanned_rows = secret_scan.scan_secrets(documents).collect()
    assert_extra_columns_preserved(scanned_rows)
    assert [(row.doc_id, row.masked_text) for row in scanned_rows] == expected
    assert [span.kind for span in scanned_rows[0].spans] == [
        "constant",
        "assign",
        "hex",
        "literal",
    ]
    masked_df = secret_scan.mask_secrets(documents)
    assert masked_df.columns == documents.columns
    assert [row[:2] for row in masked_df.collect()] == expected


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.scan_secrets(make_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
