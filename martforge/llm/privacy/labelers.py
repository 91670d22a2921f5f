"""Weak-supervision labeling functions. Each checks a candidate span or its context and votes for, against or abstains."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from martforge.llm.privacy.kinds import passes_iban_check

Test = Callable[[Column], Column]

# Gazetteers. The name lists cover common English, French, German and Spanish names.
_GIVEN_NAMES = """
    Alice Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emma Hans James Jane Jean Jennifer Jessica
    John José Joseph Juan Julia Karen Klaus Laura Linda Maria Marie Mary Michael Michel Patricia Paul Peter Pierre
    Richard Robert Sarah Sophie Susan Thomas Ursula William
"""
_SURNAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Durand Fernández Fischer Garcia García González Johnson Jones López
    Martin Martínez Meyer Miller Moreau Müller Petit Rodríguez Schmidt Schneider Smith Taylor Wagner Weber Williams
"""
_NON_PERSON_WORDS = """
    Avenue Bank City College Commons Company Corporation Foundation Inc Institute Licence License Ltd Road Street The
    United University
"""
_STREET_TYPES = "Avenue Ave Boulevard Blvd Calle Court Drive Lane Place Platz Road Rd Rue Square St Straße Street Way"
_MAIL_DOMAINS = "com de edu es fr gmail hotmail net org outlook uk yahoo"
_SHARED_MAILBOXES = "admin contact info noreply sales support webmaster"
# Access key prefixes of widely used services.
_KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _value_matches(pattern: str) -> Test:
    return lambda proposal: proposal["value"].rlike(pattern)


def _contains_any_word(words: str) -> Test:
    return _value_matches(rf"(?<!\p{{L}}){_regex_alternation(words)}(?!\p{{L}})")


def _preceded_by(words: str) -> Test:
    """Build a predicate that checks whether one of ``words`` precedes the span, with at most two words in between."""
    pattern = rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
    return lambda proposal: proposal["before"].rlike(pattern)


def _context_matches(side: str, pattern: str) -> Test:
    return lambda proposal: proposal[side].rlike(pattern)


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes on spans of the types in ``kinds`` when ``test`` is true: PII if ``personal``, else non-PII.

    The predicate receives a struct with the span's ``value`` and the context ``before`` and ``after`` it.
    """

    name: str
    kinds: tuple[str, ...]
    personal: bool
    test: Test


_MAIL = ("email", "mailbox")
_PHONES = ("phone", "telephone")
_NUMERIC_PII_TYPES = ("ip", "card", *_PHONES, "ssn", "iban")
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:key|passw(?:or)?d|pwd|secret|token)["']? ?[=:]\W*\z"""
)
_NAME_PREFIX_PATTERN = (
    r"(?:\b(?:Dr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.|name is|[Rr]egards,)\s\z"
)

_PATTERN_LABELERS = (
    LabelingFunction(
        "spelled_dot", ("mailbox",), True, _value_matches(r"[(\[]dot[)\]]")
    ),
    LabelingFunction("area_code", _PHONES, True, _value_matches(r"\([0-9]+\)|^0[1-9]")),
    LabelingFunction(
        "dialling_plan",
        _PHONES,
        True,
        _value_matches(
            r"^(?:\+1 ?)?\(?[2-9][0-9]{2}\)?[ .-]?[2-9][0-9]{2}[ .-][0-9]{4}$"
        ),
    ),
    LabelingFunction(
        "issued_ssn",
        ("ssn",),
        True,
        _value_matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    LabelingFunction(
        "iban_checksum",
        ("iban",),
        True,
        lambda proposal: passes_iban_check(proposal["value"]),
    ),
    LabelingFunction(
        "key_format",
        ("secret",),
        True,
        _value_matches("^(?:A[KS]IA[A-Z0-9]{16}|gh[op]_[A-Za-z0-9]{36}|AIza.{35})$"),
    ),
    LabelingFunction(
        "ordinary_words", ("secret",), False, _value_matches("^[A-Z]?[a-z_/-]++$")
    ),
    LabelingFunction(
        "one_digit",
        _NUMERIC_PII_TYPES,
        False,
        _value_matches(r"^[^0-9]*+([0-9])(?:\1|[^0-9])*+$"),
    ),
    LabelingFunction(
        "stutter", ("name",), False, _value_matches(r"(?:^| )(\S++) \1(?: |$)")
    ),
)
_GAZETTEER_LABELERS = (
    LabelingFunction("given_name", ("name",), True, _contains_any_word(_GIVEN_NAMES)),
    LabelingFunction(
        "surname", ("name",), True, _value_matches(f" {_regex_alternation(_SURNAMES)}$")
    ),
    LabelingFunction(
        "institution", ("name",), False, _contains_any_word(_NON_PERSON_WORDS)
    ),
    LabelingFunction(
        "street_type", ("address",), True, _contains_any_word(_STREET_TYPES)
    ),
    LabelingFunction("mail_domain", _MAIL, True, _contains_any_word(_MAIL_DOMAINS)),
    LabelingFunction(
        "shared_mailbox",
        _MAIL,
        False,
        _value_matches(rf"^{_regex_alternation(_SHARED_MAILBOXES)}\b"),
    ),
    LabelingFunction(
        "key_prefix",
        ("secret",),
        True,
        _value_matches(f"^{_regex_alternation(_KEY_PREFIXES)}"),
    ),
)
_CONTEXT_LABELERS = (
    LabelingFunction(
        "write_to", _MAIL, True, _preceded_by("contact email mail reach write")
    ),
    LabelingFunction(
        "call",
        _PHONES,
        True,
        _preceded_by(
            "call cell fax mobile phone tel telefon telephone téléphone teléfono"
        ),
    ),
    LabelingFunction("social_security", ("ssn",), True, _preceded_by("security ssn")),
    LabelingFunction(
        "account",
        ("card", "iban"),
        True,
        _preceded_by("account card compte cuenta iban konto"),
    ),
    LabelingFunction(
        "born",
        ("birthdate",),
        True,
        _preceded_by("birth birthday born dob geboren nacida nacido né née"),
    ),
    LabelingFunction(
        "lives_at",
        ("address",),
        True,
        _preceded_by("address adresse deliver dirección live lives ship"),
    ),
    LabelingFunction(
        "assigned",
        ("secret",),
        True,
        _context_matches("before", _SECRET_ASSIGNMENT_PATTERN),
    ),
    LabelingFunction(
        "title", ("name",), True, _context_matches("before", _NAME_PREFIX_PATTERN)
    ),
    LabelingFunction(
        "speaks",
        ("name",),
        True,
        _context_matches("after", r"^,? (?:aged|said|says|was born|wrote)\b"),
    ),
    LabelingFunction(
        "reference",
        _NUMERIC_PII_TYPES,
        False,
        _preceded_by("invoice isbn item order part serial sku version"),
    ),
    LabelingFunction(
        "digest",
        ("secret",),
        False,
        _preceded_by("checksum commit digest hash md5 sha"),
    ),
    LabelingFunction(
        "published",
        ("birthdate",),
        False,
        _preceded_by("accessed due posted published updated"),
    ),
)
LABELERS = (*_PATTERN_LABELERS, *_GAZETTEER_LABELERS, *_CONTEXT_LABELERS)

# Additional features for the final classifier. These do not vote.
SHAPE_FEATURES: tuple[Test, ...] = (
    _value_matches("[0-9]"),
    _value_matches(r"[0-9]\p{L}|\p{L}[0-9]"),
    _value_matches("^.{24}"),
    _context_matches("before", r"""["'=:] ?\z"""),
    _context_matches("before", r"(?:\A|\n|[.!?] )\z"),
)
