"""PII type definitions: candidate patterns, validators, gazetteers and context keywords.

The patterns use possessive quantifiers and only match from the start of a character run, so they
run in linear time and do not overflow the stack on long texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from tallymill.llm.spans import RegexSearch, build_keyword_pattern

# Common given names and surnames in English, French, German and Spanish.
_PERSONAL_NAMES = """
    alice ana anna antonio barbara carlos carmen charles daniel david elizabeth emma hans james
    jane jean jennifer john josé joseph juan julia laura linda luis maria marie mary michael
    patricia paul peter pierre richard robert sarah sophie susan thomas william
    bernard brown davis dubois fernández fischer garcía garcia gonzález johnson jones lópez martin
    martínez meyer miller moreau müller rodríguez schmidt schneider smith taylor weber williams
    wilson"""
# Street types and their abbreviations.
_STREET_WORDS = """
    allee ave avenida avenue blvd boulevard calle drive lane place platz plaza rd road rue st
    strasse straße street way weg"""
# Words that precede a person's name but are not part of it.
_TITLES = "dr frau herr madame monsieur mr mrs ms prof señor señora"
_GREETINGS = (
    "ask author call contact dear hello hi name patient regards signed sincerely thanks"
)

# Words within a span that indicate a non-personal name or mailbox, such as an organisation's.
NON_PII_WORDS = """
    agency association bank center city college company corporation department foundation general
    group inc institute international library license national noreply office public school society
    software states university"""
# Context keywords that precede a non-personal number or name.
NON_PII_CUES_BEFORE = (
    "build doi invoice isbn item order part release serial sku ticket version"
)
# Context keywords that follow a non-personal number or name.
NON_PII_CUES_AFTER = "bytes dollars euros gmbh inc kg km license llc ltd rows units"
# Context keywords that follow a person's name or personal details.
PII_CUES_AFTER = (
    "asked born cvv expires ext home lives mobile replied said says told wrote"
)


@dataclass(frozen=True)
class PiiType:
    """Detection rules for a PII type: ``search`` finds candidates, and the rest drive the labelers.

    ``form`` is a regex that fully matches a typical value, ``check`` validates its digits,
    ``known`` is a regex of gazetteer entries, and ``cues`` lists context keywords that precede it.
    For a *base* type, only ``check`` determines whether a candidate is reported.
    """

    search: RegexSearch
    cues: str
    form: str | None = None
    check: Callable[[Column], Column] | None = None
    known: str | None = None
    is_base: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})?(?:\.|$)){4}$")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_values = transform(split(reverse(_extract_digits(value)), ""), to_luhn_value)
    has_valid_checksum = (
        aggregate(luhn_values, lit(0), lambda acc, x: acc + x) % 10 == 0
    )
    return when(
        length(_extract_digits(value)).between(12, 19), has_valid_checksum
    ).otherwise(False)


def _has_valid_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate an IBAN's mod-97 checksum. Return null for other account numbers."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(translate(value, " ", ""), "^(....)(.*)", "$2$1")
    return when(
        value.rlike("^[A-Z]"),
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1,
    )


def _build_number_search(pattern: str) -> RegexSearch:
    return RegexSearch(rf"(?<![\w+.-])(?:{pattern})(?![\w-]|\.[0-9])", "[0-9]")


_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_OBFUSCATED_AT_PATTERN = r"\x20?[(\[]at[)\]]\x20?|\x20at\x20"
_OBFUSCATED_DOT_PATTERN = r"\x20?[(\[]dot[)\]]\x20?|\x20dot\x20"

# Spans with the same start offset are listed in this order.
PII_TYPES = {
    "email": PiiType(
        RegexSearch(
            rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            "@",
        ),
        cues="contact correo courriel email mail mailto reach write",
        form=r"[^@]{1,64}@[^@]{1,253}\.[A-Za-z]{2,24}",
        known=build_keyword_pattern(
            "aol gmail gmx hotmail icloud mail outlook proton yahoo"
        ),
        is_base=True,
    ),
    "ip": PiiType(
        RegexSearch(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]"),
        cues="address client host ip login remote",
        form=r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
        check=_has_valid_octets,
        is_base=True,
    ),
    "card": PiiType(
        RegexSearch(r"[0-9](?:[\x20-]?[0-9])++", "[0-9]"),
        cues="amex card carte credit karte mastercard tarjeta visa",
        form=r"[0-9]{4}(?:[\x20-][0-9]{4}){3}",
        check=_is_card_number,
        is_base=True,
    ),
    "phone": PiiType(
        RegexSearch(r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]"),
        cues="call fax mobile phone tel telefon teléfono téléphone",
        form=r"\+[1-9][0-9]{0,2}(?:[\x20.-]?\(?[0-9]{1,4}+\)?){2,6}",
        check=_has_valid_phone_length,
        known=r"^\+(?:1|33|34|44|49|52|81|86|91)\b",
        is_base=True,
    ),
    "spelled_email": PiiType(
        RegexSearch(
            rf"(?<![\w.-])[\w.-]++(?:{_OBFUSCATED_AT_PATTERN})[\w-]++(?:(?:{_OBFUSCATED_DOT_PATTERN})[\w-]++)++",
            r"dot\b",
        ),
        cues="contact email mail reach write",
        form=r".*[(\[]at[)\]].*",
        known=build_keyword_pattern("com de edu es fr gmail net org outlook uk yahoo"),
    ),
    "local_phone": PiiType(
        _build_number_search(
            r"(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}[\x20.-][0-9]{3,4}"
        ),
        cues="call fax mobile phone tel telefon teléfono téléphone",
        form=r"(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}",
    ),
    "national_id": PiiType(
        _build_number_search(
            "[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}[A-Z]?|[0-9]{8}[A-Z]"
        ),
        cues="dni insurance passport security ssn taxpayer",
        form="(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    "account": PiiType(
        _build_number_search(
            r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?|[0-9]{8,20}"
        ),
        cues="account card compte cuenta iban konto routing",
        check=_is_iban,
    ),
    "birth_date": PiiType(
        _build_number_search(
            "[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4}"
        ),
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    "address": PiiType(
        _build_number_search(
            rf"[0-9]{{1,5}},?(?:\x20(?:avenue|calle|de|la|rue))*+(?:\x20{_CAPITALIZED_WORD_PATTERN}){{1,4}}"
        ),
        cues="address adresse dirección lives living resides ship",
        known=build_keyword_pattern(_STREET_WORDS),
    ),
    "name": PiiType(
        RegexSearch(
            rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{build_keyword_pattern(f'{_TITLES} {_GREETINGS}')})"
            rf"{_CAPITALIZED_WORD_PATTERN}(?:\x20\p{{Lu}}\.)?(?:\x20{_CAPITALIZED_WORD_PATTERN}){{1,3}}",
            r"\x20\p{Lu}(?:\.|(?<=\p{Ll}..))",
        ),
        cues=f"{_TITLES} {_GREETINGS}",
        form=r"\S+\x20\p{Lu}\.\x20\S+",
        known=build_keyword_pattern(_PERSONAL_NAMES),
    ),
}
