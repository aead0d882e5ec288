"""PII type definitions, with the regex patterns and gazetteers used by the labeling functions.

Patterns use possessive quantifiers and only match from the start of a run, so long runs of digits
or letters are matched in linear time without overflowing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NEVER_MATCH = "(?!)"

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Ana Andreas Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel
    David Elena Elizabeth Emily Emma François Hans Isabel Jacques James Jane Javier Jean Jennifer
    John José Juan Julia Jürgen Klaus Laura Linda Lucía Luis Lukas Manuel Maria María Marie Mary
    Michael Miguel Monika Nicolas Olivia Patricia Paul Peter Pierre Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
# Words that indicate the name of an organisation, place or work.
NON_PERSON_WORDS = """
    Avenue Bank College Commons Company Foundation Hotel Inc Institute Licence License Ltd Museum
    Park Public Road School Software Street University Version
""".split()
# Titles, and capitalised words that introduce a name without being part of it.
TITLES = "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
NAME_LEAD_IN_WORDS = "Ask Call Contact Dear Hello Hi".split()
STREET_SUFFIXES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street Way".split()
)
EMAIL_TLDS = "com de edu es eu fr gov info io net org uk".split()
FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp".split()
IBAN_COUNTRY_CODES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
# Context words indicating that the number that follows is not PII.
NON_PII_CUES = (
    "build invoice isbn item order part ref release serial sku ticket version".split()
)


def any_of(words: list[str]) -> str:
    """Build a non-capturing regex group that matches any of the given words."""
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _always_valid(value: Column) -> Column:
    return value.isNotNull()


def _abstain(value: Column) -> Column:
    return F.lit(None).cast("boolean")


def _is_ip(value: Column) -> Column:
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.rlike(f"^{octet_pattern}$")
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        term = digit.cast("int") * (1 + i % 2)
        return F.when(term > 9, term - 9).otherwise(term)

    digits = _extract_digits(value)
    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(F.length(digits).between(14, 19), passes_luhn).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII type.

    Candidates are matches of ``pattern`` in texts that pass the ``hint`` regex prefilter.

    The regex labeler votes with ``well_formed`` and abstains on null. The gazetteer labeler votes
    for values that match ``known`` and against those that match ``excluded``. The context labeler
    votes for candidates preceded by one of the ``cues``.
    """

    name: str
    pattern: str
    hint: str
    well_formed: Callable[[Column], Column]
    cues: str
    known: str = NEVER_MATCH
    excluded: str = NEVER_MATCH


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_MAIL_CUES = "e-?mail|mailto|contact|write to|courriel|correo"
_PHONE_CUES = "phone|tel|telefon|téléphone|teléfono|call|mobile|fax"
_NAME_WORD = r"\p{Lu}\p{Ll}++"

BASE_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        well_formed=_always_valid,
        cues=_MAIL_CUES,
        known=rf"(?i)\.{any_of(EMAIL_TLDS)}$",
        excluded=rf"(?i)^no-?reply@|\.{any_of(FILE_EXTENSIONS)}$",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        well_formed=_is_ip,
        cues="ip|address|host|client|server",
        excluded=r"^(?:0|10|127|192\.168|255)\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        well_formed=_is_card,
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
        known=r"^(?:4|5[1-5]|3[47]|6011).{11}",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        well_formed=_is_phone,
        cues=_PHONE_CUES,
        known=r"^\+(?:1|7|3[0-49]|4[13-9]|5[1-8]|6[0-6]|8[1246]|9[0-5])",
    ),
)
FURTHER_KINDS = (
    PiiKind(
        "masked_email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        hint=r"[\[(]at[\])]",
        well_formed=_always_valid,
        cues=_MAIL_CUES,
        known=rf"(?i)\b{any_of(EMAIL_TLDS)}$",
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+(])(?<![0-9)][ .-])(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?![ .-]?\d|\w)",
        hint="[0-9]",
        well_formed=lambda value: F.when(
            value.rlike(r"^\(?[2-9]\d\d(?:\) ?|-)\d{3}-"), True
        ),
        cues=_PHONE_CUES,
        excluded=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
        hint="[0-9]",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues="ssn|social security|taxpayer",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b",
        hint="[0-9]",
        well_formed=_is_iban,
        cues="iban|account|konto|compte|cuenta",
        known=f"^{any_of(IBAN_COUNTRY_CODES)}",
    ),
    PiiKind(
        "birth_date",
        r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)",
        hint="[0-9]",
        well_formed=_abstain,
        cues="born|birth|birthday|dob|geboren|née? le|nacid[oa]",
    ),
    PiiKind(
        "address",
        rf"(?<![\w.-])\d{{1,5}}(?: {_NAME_WORD}){{2,4}}",
        hint="[0-9]",
        well_formed=_abstain,
        cues="address|lives at|resides at|ship to",
        known=rf" \S++ {any_of(STREET_SUFFIXES)}\b",
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{any_of(TITLES + NAME_LEAD_IN_WORDS)} )"
        rf"({_NAME_WORD})(?: (?!\1(?!\p{{L}})){_NAME_WORD}){{1,2}}",
        hint="",
        well_formed=_abstain,
        cues=rf"(?:{any_of(TITLES)}|dear|name is|name|signed|author)(?=[.:]? $)",
        known=f"(?:^| ){any_of(GIVEN_NAMES)} ",
        excluded=rf"\b{any_of(NON_PERSON_WORDS)}\b",
    ),
)
KINDS = BASE_KINDS + FURTHER_KINDS
