"""Author name parsing for 'Last, First', 'Last, F.' and 'First Last', in any case or spacing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes treated as part of the surname.
SURNAME_PARTICLES = (
    "al",
    "bin",
    "da",
    "de",
    "del",
    "della",
    "den",
    "der",
    "di",
    "dos",
    "du",
    "la",
    "le",
    "ten",
    "ter",
    "van",
    "von",
)

# Keywords that identify a group author.
GROUP_WORDS = (
    "association",
    "collaboration",
    "committee",
    "consortium",
    "group",
    "initiative",
    "institute",
    "investigators",
    "network",
    "organization",
    "project",
    "society",
    "team",
    "university",
)

_SURNAME = rf"(?:^| )((?:(?:{'|'.join(SURNAME_PARTICLES)}) ){{0,3}}[^ ]+) ?$"
_GROUP_WORD = rf"\b(?:{'|'.join(GROUP_WORDS)})\b"


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, collapsing whitespace and full stops into single spaces."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\s\p{Z}.]+", " "))


def parse_name(name: Column) -> Column:
    """Parse a normalized name into `surname` and `given` (the first given name or initial).

    For group authors and single-word names, `surname` is the full name and `given` is empty.
    """
    is_surname_first = name.contains(",")
    surname_text = F.when(is_surname_first, F.substring_index(name, ",", 1)).otherwise(
        F.regexp_extract(name, r"^[^ ]+ (.*)", 1)
    )
    given = F.when(
        is_surname_first, F.regexp_extract(name, r", ?([^ ,]*)", 1)
    ).otherwise(F.regexp_extract(name, r"^([^ ]+) ", 1))
    surname = F.regexp_extract(surname_text, _SURNAME, 1)
    is_person = (given != "") & (surname != "") & ~name.rlike(_GROUP_WORD)
    return F.when(
        is_person, F.struct(surname.alias("surname"), given.alias("given"))
    ).otherwise(F.struct(name.alias("surname"), F.lit("").alias("given")))
