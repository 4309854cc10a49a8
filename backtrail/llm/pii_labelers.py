"""PII entity types and the labeling functions that vote on candidate spans.

A labeler takes a struct of `kind`, the span's `text`, and the context `before` and `after` it.
It returns 1 for PII, -1 for not PII, or 0 to abstain.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)


class EntityType(NamedTuple):
    """A PII type. Spans are the leftmost matches of `pattern`; `hint` is an optional regex prefilter."""

    name: str
    hint: str | None
    pattern: str


class Labeler(NamedTuple):
    """A labeling function and its prior accuracy."""

    name: str
    vote: Callable[[Column], Column]
    prior_accuracy: float


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers.
_GIVEN_NAMES = _any_of(
    """Ahmed Alice Ana Andrew Anna Barbara Bob Camille Carlos Carmen Charles Daniel David Elizabeth
    Emily Emma Fatima Hans Ivan Jacques James Jane Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Maria María Marie Mark Mary Michael
    Mohammed Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang"""
)
_SURNAMES = _any_of(
    """Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Fernández Fischer Garcia García
    González Jackson Johnson Jones Khan Kim Kumar Lee Lopez López Martin Martínez Meyer Miller Moore
    Moreau Müller Nguyen Patel Petit Rodriguez Rodríguez Schmidt Schneider Singh Smith Taylor
    Thompson Wagner Wang Weber Williams Wilson Zhang"""
)
_INSTITUTIONS = _any_of(
    """Airport Bank Bridge Church City College Commons Company Corporation County Foundation
    Hospital Hotel Inc Institute Library License Ltd Museum Park Press Prize Public School Station
    University"""
)
_STREETS = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"
)
_ROLE_MAILBOXES = _any_of(
    "admin contact help info noreply no-reply postmaster sales support"
)
_MAIL_DOMAINS = _any_of("com de edu es eu fr gov io net org uk")
_IBAN_COUNTRIES = _any_of("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
_CARD_ISSUERS = _any_of("4 5[1-5] 2[2-7] 3[47] 6011 65")
_CALLING_CODES = _any_of("1 33 34 39 44 49 52 55 61 81 86 91")
_KEY_PREFIXES = _any_of("AKIA ASIA AIza gh[opsu]_ glpat- sk[-_] xox[abp]-")
_TITLES = _any_of(
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)
_OPENERS = _any_of(
    "Ask Call Contact Dear Email From Hello Hi Meet Please Thanks The To"
)

_DIGIT = "[0-9]"
_ALONE = r"(?<![\w.+-])"
_ENDS = r"(?![\w-]|\.[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}++(?!\p{L})"
_AT = r"[\[({](?:at|AT)[\])}]"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?| dot )"
_API_KEY = rf"{_KEY_PREFIXES}[\w-]{{16,}}+"

# Java's regex engine recurses on repeated groups and rescans long runs. Possessive quantifiers and
# lookbehinds avoid both without changing the matches.
BASE_ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityType("ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    EntityType("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++"),
    EntityType("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]"),
)
LEARNED_ENTITY_TYPES = (
    EntityType(
        "mailbox", _AT, rf"{_ALONE}[\w.+-]++ ?{_AT} ?[\w-]++(?:{_DOT}[\w-]++)++"
    ),
    EntityType(
        "telephone",
        _DIGIT,
        rf"(?=[(0-9]){_ALONE}(?:\([0-9]{{2,5}}\) ?|[0-9]{{2,5}}[ .-])[0-9]{{3,4}}[ .-][0-9]{{4}}"
        + _ENDS,
    ),
    EntityType(
        "ssn", _DIGIT, rf"(?=[0-9]){_ALONE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_ENDS}"
    ),
    EntityType(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    ),
    EntityType("account", _DIGIT, rf"(?=[0-9]){_ALONE}[0-9]{{8,19}}{_ENDS}"),
    EntityType(
        "birthdate",
        _DIGIT,
        rf"(?=[0-9]){_ALONE}(?:[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{{2}}"
        rf"|(?:19|20)[0-9]{{2}}-[01][0-9]-[0-3][0-9]){_ENDS}",
    ),
    EntityType(
        "address",
        _DIGIT,
        rf"(?=[0-9]){_ALONE}[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} {_STREETS}\b",
    ),
    EntityType(
        "secret",
        "[=:_-]|AKIA|ASIA|AIza",
        rf"""(?<![\w-])(?:{_API_KEY}|(?<=[=:] ?["']?)\w[\w/+!@#$%^&*-]{{4,}}\w)""",
    ),
    EntityType(
        "name",
        None,
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{_OPENERS}|{_TITLES})\b)"
        rf"(?:{_CAPITALISED}(?: {_CAPITALISED}){{1,3}}|(?<=\. )(?<=\b{_TITLES}\. ){_CAPITALISED})",
    ),
)
ENTITY_TYPES = BASE_ENTITY_TYPES + LEARNED_ENTITY_TYPES

# Typical value formats, by entity type.
_FORMATS = {
    "email": r"^[A-Za-z][\w.+-]*@.*\.[A-Za-z]{2,}$",
    "ip": r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
    "card": r"^(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})$",
    "phone": r"^\+[0-9]{1,3}[ .-]",
    "mailbox": rf"{_DOT}[A-Za-z]{{2,}}$",
    "telephone": r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
    "ssn": r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    "secret": rf"^{_API_KEY}$",
}
_KNOWN_PARTS = {
    "email": rf"(?i)\.{_MAIL_DOMAINS}$",
    "card": rf"^(?=.{{13}}){_CARD_ISSUERS}",
    "phone": rf"^\+{_CALLING_CODES}",
    "mailbox": rf"(?i)\b{_MAIL_DOMAINS}$",
    "iban": rf"^{_IBAN_COUNTRIES}",
    "address": rf" {_STREETS}$",
    "secret": rf"^{_KEY_PREFIXES}",
    "name": rf"\b{_GIVEN_NAMES} ",
}
_NON_PERSONAL_PATTERNS = {
    "email": rf"(?i)^{_ROLE_MAILBOXES}@",
    "ip": r"^(?:0|127|255)\.",
    "mailbox": rf"(?i)^{_ROLE_MAILBOXES}\b",
    "telephone": r"^\(?8(?:00|55|66|77|88)\b",
    "name": rf" (?:{_INSTITUTIONS}|{_STREETS})\b",
}
_PLACEHOLDER = r"(?i)^(\w)(?:[ .-]?\1)++$|^0?12345678|xxxx|\*{4}|change_?me|your[_-]|^(\p{L}+) \2(?: |$)"

# Context keywords that precede or follow a value.
_CONTEXT_GAP = r"\b[^.\n]{0,16}$"
_PHONE_CONTEXT = rf"(?i)\b{_any_of('call cell fax mobile phone tel telefon teléfono téléphone')}{_CONTEXT_GAP}"
_EMAIL_CONTEXT = rf"(?i)\b{_any_of('contact e-?mail mail reach write')}{_CONTEXT_GAP}"
_BANKING_CONTEXT = rf"(?i)\b{_any_of('account amex bank card iban konto mastercard passport visa')}{_CONTEXT_GAP}"
_LEFT_CONTEXTS = {
    "email": _EMAIL_CONTEXT,
    "ip": rf"(?i)\b{_any_of('address client host ip login')}{_CONTEXT_GAP}",
    "card": _BANKING_CONTEXT,
    "phone": _PHONE_CONTEXT,
    "mailbox": _EMAIL_CONTEXT,
    "telephone": _PHONE_CONTEXT,
    "ssn": rf"(?i)\b(?:ssn|social security){_CONTEXT_GAP}",
    "iban": _BANKING_CONTEXT,
    "account": _BANKING_CONTEXT,
    "birthdate": rf"(?i)\b{_any_of('birth birthday born dob geboren nacid[ao] née?')}{_CONTEXT_GAP}",
    "address": rf"(?i)\b{_any_of('address deliver home lives? resides ship')}{_CONTEXT_GAP}",
    "secret": rf"""(?i){_any_of("api.?key _key passwd password pwd secret token")}["' =:]+$""",
    "name": rf"(?:\b{_TITLES}\.?|\bDear|\b[Nn]ame(?: is|:)|\bSincerely,)\s$",
}
_PHONE_SUFFIX = r"(?i)^,? ?\(?(?:cell|ext|home|mobile|work)\b"
_RIGHT_CONTEXTS = {
    "card": r"(?i)^\W+(?:cvc|cvv|exp)",
    "phone": _PHONE_SUFFIX,
    "telephone": _PHONE_SUFFIX,
    "address": r"^,? (?:Apt|Flat|Suite|Unit|\p{Lu}\p{Ll}+,? [A-Z]{2}\b)",
    "name": r"^,? (?:aged|lives|said|says|was born|wrote)\b",
}
_TECHNICAL_CONTEXT = (
    rf"(?i)\b{_any_of('build commit invoice isbn order release serial sha sku ticket version')}"
    + _CONTEXT_GAP
)


def passes_validation(span: Column) -> Column:
    """Return whether a span passes its type's checksum or range checks, or null if there are none."""
    entity_type, text = span["kind"], span["text"]
    digits = regexp_replace(text, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        when(entity_type == "ip", text.rlike(rf"^(?:{octet}\.){{3}}{octet}$"))
        .when(
            entity_type == "card", length(digits).between(13, 19) & _passes_luhn(digits)
        )
        .when(entity_type == "phone", length(digits).between(9, 15))
        .when(
            entity_type == "iban",
            _iban_remainder(replace(text, lit(" "), lit(""))) == 1,
        )
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_values = transform(split(reverse(digits), ""), to_luhn_value)
    return aggregate(luhn_values, lit(0), lambda acc, x: acc + x) % 10 == 0


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return aggregate(
        split(regexp_replace(iban, "^(....)(.*)", "$2$1"), ""), lit(0), update_remainder
    )


def _make_regex_labeler(
    field: str, patterns: str | Mapping[str, str], vote: int
) -> Callable[[Column], Column]:
    """Build a labeler that returns `vote` when a span field matches a shared or per-type pattern."""

    def labeler(span: Column) -> Column:
        if isinstance(patterns, str):
            return when(span[field].rlike(patterns), vote).otherwise(0)
        conditions = (
            when(span["kind"] == k, span[field].rlike(p)) for k, p in patterns.items()
        )
        return when(coalesce(*conditions), vote).otherwise(0)

    return labeler


def _validation_vote(span: Column) -> Column:
    return coalesce(2 * passes_validation(span).cast("int") - 1, lit(0))


LABELERS = (
    Labeler("regex_format", _make_regex_labeler("text", _FORMATS, 1), 0.8),
    Labeler("regex_check", _validation_vote, 0.9),
    Labeler("regex_placeholder", _make_regex_labeler("text", _PLACEHOLDER, -1), 0.95),
    Labeler("gazetteer_known_part", _make_regex_labeler("text", _KNOWN_PARTS, 1), 0.8),
    Labeler(
        "gazetteer_surname",
        _make_regex_labeler("text", {"name": rf" {_SURNAMES}$"}, 1),
        0.8,
    ),
    Labeler(
        "gazetteer_public", _make_regex_labeler("text", _NON_PERSONAL_PATTERNS, -1), 0.9
    ),
    Labeler("context_before", _make_regex_labeler("before", _LEFT_CONTEXTS, 1), 0.9),
    Labeler("context_after", _make_regex_labeler("after", _RIGHT_CONTEXTS, 1), 0.8),
    Labeler(
        "context_technical", _make_regex_labeler("before", _TECHNICAL_CONTEXT, -1), 0.9
    ),
)

# Span classifier features in addition to the votes, as (span field, pattern).
SHAPE_FEATURES = {
    "long": ("text", "^.{16}"),
    "letters_and_digits": ("text", "[A-Za-z][0-9]|[0-9][A-Za-z]"),
    "assigned": ("before", """[=:] ?["']?$"""),
    "opens_sentence": ("before", r"(?:^|[.!?] |\n)\z"),
}
