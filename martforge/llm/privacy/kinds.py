"""PII types and the regular expressions that match their candidate spans.

The patterns use Java syntax. Their lookbehinds and possessive quantifiers do not change what matches; they prevent
quadratic runtime and stack overflows on very long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)


@dataclass(frozen=True)
class PiiType:
    """A PII type. ``pattern`` is only applied to text that matches ``hint``, a much cheaper prefilter.

    ``proof`` is an optional validator: matches that pass it are always treated as PII, and the rest are dropped.
    Matches of types without a validator are classified from the labeling functions' votes.
    """

    name: str
    hint: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda n, i: when((i % 2 == 1) & (n < 9), n * 2 % 9).otherwise(n),
    )
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return length(_extract_digits(value)).between(14, 19) & passes_luhn


def passes_iban_check(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""
    rearranged = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    numbers = transform(
        split(rearranged, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


_DIGIT = "[0-9]"
_IPV4_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_AT = r" ?[(\[]at[)\]] ?"
_DOT = r"(?:\.| ?[(\[]dot[)\]] ?)"
_AREA_CODE = r"(?:\([0-9]{2,4}\) ?|[0-9]{3,5}[ .-])"
_DATE = "(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})"
_SECRET_CHAR = "[A-Za-z0-9_+/-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"

PII_TYPES = (
    PiiType(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        lambda value: lit(True),
    ),
    PiiType(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(_IPV4_OCTETS),
    ),
    PiiType("card", _DIGIT, "[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiType(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
    PiiType(
        "mailbox",
        r"[(\[]",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})++",
    ),
    PiiType(
        "telephone",
        _DIGIT,
        "(?<![0-9.+-])(?<![0-9] )"
        + _AREA_CODE
        + "[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
    ),
    PiiType("ssn", _DIGIT, "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])"),
    PiiType(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    PiiType("birthdate", _DIGIT, f"(?<![0-9]){_DATE}(?![0-9])"),
    PiiType(
        "address", _DIGIT, rf"(?<![0-9.-])[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{2,4}}"
    ),
    PiiType(
        "secret",
        "[=:_0-9]|[A-Z]{16}",
        rf"""(?<!{_SECRET_CHAR})(?:{_SECRET_CHAR}{{20,}}+|(?<=[=:] ?["']?){_SECRET_CHAR}{{6,}}+)""",
    ),
    PiiType("name", " ", rf"{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{1,2}}"),
)
VALIDATED_PII_TYPES = [pii_type.name for pii_type in PII_TYPES if pii_type.proof]
