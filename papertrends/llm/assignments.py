"""Extract literal assignments from source code and config files and score them as secrets.

One token regex covers Python, JavaScript, Java, C, Go, PHP, shell, container files, JSON, YAML,
INI and XML, because a document's language is unknown and it may mix code with prose.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

MIN_SCORE = 0.5

# Text without any of these substrings contains no assignments.
ASSIGNMENT_MARKERS = ("=", ":", "</", '("', "('", "#define ", "ENV ", "setenv ")

# Weights for how strongly a word or adjacent word pair in an identifier indicates a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(("password", "passwd", "passphrase", "secret", "credential"), 1.0),
    **dict.fromkeys(
        ("apikey", "accesskey", "privatekey", "secretkey", "signingkey"), 1.0
    ),
    **dict.fromkeys(("token", "pwd", "authorization", "bearer", "encryptionkey"), 0.9),
    **dict.fromkeys(("auth", "pass", "dsn"), 0.7),
    **dict.fromkeys(("key", "salt"), 0.5),
}
# Identifier suffixes that indicate metadata about a secret rather than the secret itself.
METADATA_WORDS = {
    *("count", "dir", "endpoint", "env", "field", "file", "header", "id"),
    *("label", "length", "name", "path", "prompt", "size", "type", "url"),
}
# The entropy needed for a full strength score, and the entropy cap for plain words.
FULL_STRENGTH_BITS = 32
PLAIN_WORDS_BITS = 19

_TOKEN = re.compile(
    r"""<(?P<tag>[A-Za-z_][\w.-]*+)>(?P<element>[^<>\n]++)</(?P=tag)>
    | (?m:^)(?:\#define|ENV|setenv)[ ]++(?P<directive>\w++)[ \t]++(?!=)
    | (?:\w++\.)*+
      (?: (?:set|put|get|add)\w*+\(["'](?P<argument>[\w.-]++)["'],
        | define\(["'](?P<defined>\w++)["'],
        | (?:set|with)(?P<setter>[A-Z_]\w*+)\((?=["']) )
    | (?<!\w)[bfru]?(?P<quote>"{3}|'{3}|`)(?P<block>(?s:.)*?)(?P=quote)
    | (?<![\w\\])[bfru]?(?P<mark>["'])(?P<string>(?:\\.|(?!(?P=mark))[^\\\n])*+)(?P=mark)
    | ://[^\s/:@]*+:(?P<password>[^\s/@]++)@
    | (?P<comparison>[=!<>]==?|::|://)
    | (?P<sign>:[ ]*(?:str|bytes|[Ss]tring|&str|Final(?:\[\w+\])?)[ ]*=|\][ ]*=(?!=)|:=|=>|[:=])
      (?:[ ]*\(\s*+)?
    | (?P<plus>\+\s*+|[ ]\.[ ])
    | (?P<word>\$\{\w++\}|[\w$][\w$@!%^*/~.-]*+)
    | (?P<other>[^ \t])""",
    re.VERBOSE,
)
_QUOTED_KINDS = ("string", "block")
_NAME_GROUPS = ("directive", "argument", "defined", "setter")
_ENTRY_KEY_PAIRS = (("name", "value"), ("key", "value"))
_LABEL = re.compile(r"""[ ]*+["']?([\w.:-]++)""")
_BEFORE_FALLBACK = re.compile(
    r"""[ ]*+(?: \$\{\w++:-
    | [\w$.]++(?:\([^()\n]*+\)|\[[^\[\]\n]*+\])?[ ]*+(?:\|\||\?[?:]|or)(?=[ ]*+["']) )""",
    re.VERBOSE,
)
_INDENTED_LINES = re.compile(r"[ ]++[|>][+-]?\r?\n([ ]++)(.*+(?:\n\1.*+)*+)")
_BEFORE_STRING = re.compile(r"""(?<=["'])\s++(?=["'])""")
_UNQUOTED = re.compile(r"""[^\s,;&"'`()\[\]{}<>]+""")
_REFERENCE = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?i:none|null|true|false|undefined|required|string|changeme|example|your[_ -].*)"
    r"|\$[A-Z_]+|[$%]?[<{\[(].*[>}\])]s?"
)


@dataclass(eq=False)
class _Value:
    """A literal at `span`, or the concatenation of `parts`; `bits` is its estimated entropy."""

    bits: float
    span: tuple[int, int] | None = None
    parts: tuple["_Value", ...] = ()


class _Assignment(NamedTuple):
    """An assignment's target name, its value and the offsets of the value expression."""

    name: str
    value: _Value
    start: int
    end: int


def name_sensitivity(name: str) -> float:
    """Score the sensitivity of a snake, kebab, dotted or camel case identifier from 0 to 1."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS or "public" in words:
        return 0.0
    terms = [*words, *map(str.__add__, words, words[1:]), words[-1].removesuffix("s")]
    return max(SENSITIVE_WORDS.get(term, 0.0) for term in terms)


def _parse_literal(text: str, start: int, end: int, is_quoted: bool = True) -> _Value:
    """Parse a literal and estimate its entropy. Placeholders and unquoted plain words score 0."""
    value = text[start:end]
    is_plain = value.rstrip(".!?").replace(" ", "").isalpha() and value[1:].islower()
    if _PLACEHOLDER.fullmatch(value) or (is_plain and not is_quoted):
        return _Value(0.0, (start, end))
    bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    return _Value(min(bits, PLAIN_WORDS_BITS) if is_plain else bits, (start, end))


def _normalize_name(name: str) -> str:
    return name.strip("${}").removeprefix("self.").removeprefix("this.")


def _parse_operand(
    text: str, token: re.Match, symbols: dict[str, _Value]
) -> tuple[_Value | None, int]:
    """Return the operand at `token` (None if computed at runtime) and the next parse offset."""
    kind = token.lastgroup
    content = token[token.lastgroup]
    if kind in _QUOTED_KINDS:
        names = [braced or bare for braced, bare in _REFERENCE.findall(content)]
        if parts := tuple(symbols[name] for name in names if name in symbols):
            return _concat_values(parts), token.end()
        return _parse_literal(text, *token.span(kind)), token.end()
    if kind != "word" or text.startswith(("(", "[", "://"), token.end()):
        return None, token.start()
    if content.startswith("${") or _normalize_name(content) in symbols:
        return symbols.get(_normalize_name(content)), token.end()
    if re.fullmatch(r"\$?[A-Za-z_.]+", content) and name_sensitivity(content):
        return None, token.start()
    end = _UNQUOTED.match(text, token.start()).end()
    return _parse_literal(text, token.start(), end, is_quoted=False), end


def _concat_values(parts: tuple[_Value, ...]) -> _Value:
    return _Value(
        min(sum(part.bits for part in parts), FULL_STRENGTH_BITS), parts=parts
    )


def _peek_token(kind: str, text: str, pos: int) -> re.Match | None:
    token = _TOKEN.search(text, pos)
    return token if token and token.lastgroup == kind else None


def _parse_expression(
    text: str, operator: re.Match, symbols: dict[str, _Value]
) -> tuple[_Value, int]:
    """Parse the concatenation after an assignment operator; return it and the offset to resume at.

    For a config lookup with a default, only the default value is available in the text.
    """
    parts, pos = [], operator.end()
    if lookup := _peek_token("argument", text, pos) or _BEFORE_FALLBACK.match(
        text, pos
    ):
        pos = lookup.end()
    while operand := _TOKEN.search(text, pos):
        part, end = _parse_operand(text, operand, symbols)
        parts += [part] if part else []
        concat = (
            _peek_token("plus", text, end)
            or "(" in operator[0]
            and _BEFORE_STRING.match(text, end)
        )
        if not concat:
            pos = (
                operand.start(operand.lastgroup)
                if operand.lastgroup in _QUOTED_KINDS
                else end
            )
            break
        pos = concat.end()
    return _concat_values(tuple(parts)), pos


def _get_assignment_target(token: re.Match, prev_token: re.Match | None) -> str | None:
    """Return the name that the value after `token` is assigned to, if any."""
    if token.lastgroup in _NAME_GROUPS:
        return token[token.lastgroup]
    if (
        token.lastgroup == "sign"
        and prev_token
        and prev_token.lastgroup in ("word", "string")
    ):
        return _normalize_name(prev_token[prev_token.lastgroup])
    return None


def _iter_assignments(text: str, constants: dict[str, _Value]) -> Iterator[_Assignment]:
    """Yield each assignment, resolving references to `constants` and earlier assignments.

    Quoted text is also scanned, since it may be a connection string or code quoted in prose.
    """
    symbols = dict(constants)
    pos = 0
    prev_token = None
    while token := _TOKEN.search(text, pos):
        kind, pos = token.lastgroup, token.end()
        if kind in ("element", "password"):
            value = _parse_literal(text, *token.span(kind))
            yield _Assignment(token["tag"] or kind, value, *token.span())
        elif kind in _QUOTED_KINDS and not _peek_token("sign", text, pos):
            pos = token.start(kind)
        elif name := _get_assignment_target(token, prev_token):
            if (block := _INDENTED_LINES.match(text, pos)) and name_sensitivity(name):
                symbols[name], end = _parse_literal(text, *block.span(2)), block.end()
            else:
                symbols[name], end = _parse_expression(text, token, symbols)
            yield _Assignment(name, symbols[name], pos, end)
            pos = pos if _peek_token("argument", text, pos) else end
        prev_token = token


def _parse_with_forward_references(text: str) -> list[_Assignment]:
    """Parse assignments, resolving forward references to uppercase names assigned exactly once."""
    assignments = list(_iter_assignments(text, {}))
    counts = Counter(a.name for a in assignments)
    constants = {
        a.name: a.value for a in assignments if a.name.isupper() and counts[a.name] == 1
    }
    return list(_iter_assignments(text, constants)) if constants else assignments


def _resolve_key_value_entries(
    text: str, assignments: list[_Assignment]
) -> list[_Assignment]:
    """Merge a config-style `name` or `key` entry and the following `value` into one assignment."""
    merged = []
    for assignment in assignments:
        names = (merged[-1].name.lower(), assignment.name.lower()) if merged else None
        if names in _ENTRY_KEY_PAIRS and (
            label := _LABEL.match(text, merged[-1].start)
        ):
            merged[-1] = assignment._replace(name=label[1])
        else:
            merged.append(assignment)
    return merged


def find_secret_spans(
    text: str, min_score: float = MIN_SCORE
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for literals assigned directly or indirectly to sensitive names.

    An assignment's score is its name sensitivity times its value strength, both from 0 to 1.
    """
    span_kinds, seen = {}, set()
    for name, value, start, end in _resolve_key_value_entries(
        text, _parse_with_forward_references(text)
    ):
        score = name_sensitivity(name) * value.bits / FULL_STRENGTH_BITS
        stack = [value] if score >= min_score else []
        while stack:
            if (part := stack.pop()) not in seen:
                seen.add(part)
                stack += part.parts
                if part.span and part.span[0] < part.span[1]:
                    is_direct = start <= part.span[0] <= end
                    span_kinds.setdefault(
                        part.span, "literal" if is_direct else "constant"
                    )
    return [(kind, *span) for span, kind in sorted(span_kinds.items())]
