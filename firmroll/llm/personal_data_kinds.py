"""Candidate patterns and weak labelers for each kind of personal data (PII).

The patterns use possessive quantifiers and are anchored at the start of a run, so that a text of a
million digits neither overflows the stack nor takes quadratic time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers and cue words, in English, German, French and Spanish.
GIVEN_NAMES = """
    alice andreas anna antonio barbara camille carlos carmen charles daniel david elizabeth emily
    emma francisco hans isabel james javier jean jennifer john josé joseph juan julia klaus laura
    linda louis lucía manuel maria maría marie mary michael michel nathalie patricia paul peter
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"""
SURNAMES = """
    anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález
    jackson johnson jones lee lefebvre lópez martin martínez meyer miller moore moreau müller pérez
    petit rodríguez sánchez schmidt schneider smith taylor wagner weber williams wilson"""
INSTITUTIONS = """
    association bank city college commons company corporation department foundation group hotel
    institute licence license museum public reserved school software states street university"""
STREET_TYPES = (
    "avenue boulevard calle court drive lane place plaza road rue square street way"
)
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo yandex"
)
ROLE_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
PERSON_CUES = """
    ask call contact dear dr frau hello herr hi madame miss monsieur mr mrs ms name patient prof
    regards señor señora signed thanks"""
WORDS_BEFORE_NAMES = f"{PERSON_CUES} from meet the"
MAIL_CUES = "contact correo courriel e-mail email mail mailto reach write"
NETWORK_CUES = "address client connected host ip logged login user visitor"
CARD_CUES = "amex card carte credit debit karte mastercard paid payment tarjeta visa"
PHONE_CUES = "call cell dial fax handy mobile móvil phone portable tel telefon teléfono téléphone"
ID_CUES = "insurance security social ssn taxpayer"
BIRTH_CUES = "birth birthday born dob geboren nacido naissance née"
HOME_CUES = "address deliver home live lives resides ship"
CATALOGUE_CUES = (
    "build chapter invoice isbn order part release section serial sku tracking version"
)
EVENT_CUES = "created expires posted published released updated"
UNITS = "bytes dollars eur euros kg km ms times usd"

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
# Luhn checksum: double every second digit from the right and sum the digits of the result.
_DOUBLED = "translate(digit, '0123456789', '0246813579')"
_LUHN_SQL = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, at) -> int(if(at % 2 = 0, digit, {_DOUBLED}))),
    0, (total, digit) -> total + digit) % 10 = 0"""
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Labeler:
    """A labeling function: votes 1 if ``field`` matches ``yes``, -1 if it matches ``no``, or abstains.

    ``field`` is the candidate's ``value``, or the text ``before`` or ``after`` it. ``trust`` is the
    labeler's prior reliability, which is then re-estimated from the corpus.
    """

    name: str
    field: str
    yes: str | None = None
    no: str | None = None
    trust: float = 0.8

    def vote(self) -> Column:
        """Return the column expression for this labeler's vote on a candidate."""
        is_positive, is_negative = (
            F.col(self.field).rlike(p) if p else F.lit(False)
            for p in (self.yes, self.no)
        )
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


@dataclass(frozen=True)
class PersonalDataKind:
    """A kind of personal data, whose candidates are the matches of ``pattern``.

    Candidates that satisfy the optional SQL predicate ``valid`` are always reported. ``clue`` is an
    optional prefilter, ``digit`` or ``at_sign``: the pattern runs only on texts that pass it.
    """

    name: str
    pattern: str
    labelers: tuple[Labeler, ...]
    clue: str | None = "digit"
    valid: str | None = None


def _keyword_pattern(keywords: str) -> str:
    return rf"(?iu)(?<!\p{{L}})({'|'.join(keywords.split())})(?!\p{{L}})"


def _context_labelers(
    cues: str, negative_cues: str = CATALOGUE_CUES, reach: int = 24
) -> tuple[Labeler, ...]:
    gap = rf"[^0-9\n]{{0,{reach}}}\z"
    return (
        Labeler(
            "words_before",
            "before",
            _keyword_pattern(cues) + gap,
            _keyword_pattern(negative_cues) + gap,
        ),
        Labeler("unit_after", "after", no=rf"\A ?{_keyword_pattern(UNITS)}"),
    )


_VALIDATOR = Labeler("validator", "validity", "passed", "failed", trust=0.95)

BASE_KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        (
            Labeler(
                "top_domain", "value", r"\.[A-Za-z]{2,}\z", r"\.([0-9]+|png|jpg|js)\z"
            ),
            Labeler("provider", "value", f"@{_keyword_pattern(MAIL_PROVIDERS)}"),
            Labeler(
                "role_mailbox", "value", no=rf"\A{_keyword_pattern(ROLE_MAILBOXES)}@"
            ),
            *_context_labelers(MAIL_CUES),
        ),
        clue="at_sign",
        valid="true",
    ),
    PersonalDataKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        (
            _VALIDATOR,
            Labeler(
                "reserved_range", "value", no=r"\A(0|10|127|192\.168|169\.254|255)\."
            ),
            *_context_labelers(NETWORK_CUES),
        ),
        valid=f"value RLIKE '^{_OCTET}([.]{_OCTET}){{3}}$'",
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        (
            _VALIDATOR,
            Labeler("grouping", "value", r"\A[0-9]{4}([ -][0-9]{4}){3}\z", r"\A.{38}"),
            Labeler(
                "issuer",
                "value",
                r"\A(4|5[1-5]|2[2-7]|3[47]|6011|65)",
                r"\A[01789]",
                0.65,
            ),
            *_context_labelers(CARD_CUES),
        ),
        valid=f"if(length({_DIGITS}) BETWEEN 13 AND 19, {_LUHN_SQL}, false)",
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        (
            _VALIDATOR,
            Labeler(
                "country_code", "value", r"\A\+(1|7|3[1-49]|4[1349]|52|91)\D", r"\A\+0"
            ),
            Labeler("decimal_number", "value", no=r"\A\+[0-9]++\.[0-9]++\z"),
            *_context_labelers(PHONE_CUES),
        ),
        valid=f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
)

KINDS = (
    *BASE_KINDS,
    PersonalDataKind(
        "local_phone",
        r"[(0-9](?<![0-9(.+-].)(?:(?<=\()[0-9]{2,4}\) ?|[0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        (
            Labeler("area_code", "value", r"\A(\(|[2-9][0-9]{2}-[0-9]{3}-)"),
            *_context_labelers(PHONE_CUES),
        ),
    ),
    PersonalDataKind(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        (
            Labeler("issued_range", "value", r"\A[0-8]", r"\A(000|666|9)|-00-|-0000"),
            *_context_labelers(ID_CUES),
        ),
    ),
    PersonalDataKind(
        "birth_date",
        r"[0-9](?<![0-9./-].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-9]{1,2}[./][0-9]{4})\b",
        (
            Labeler("lifetime", "value", no=r"\b(?!19|20)[0-9]{4}"),
            *_context_labelers(BIRTH_CUES, EVENT_CUES),
        ),
    ),
    PersonalDataKind(
        "address",
        r"[0-9](?<![\w.)+-].)[0-9]{0,4}(?: \p{Lu}\p{Ll}{1,20}+){2,3}",
        (
            Labeler("street_type", "value", _keyword_pattern(STREET_TYPES)),
            *_context_labelers(HOME_CUES),
        ),
    ),
    PersonalDataKind(
        "person",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}{1,20}+(?= \p{Lu})"
        f"(?<!{_keyword_pattern(WORDS_BEFORE_NAMES)})"
        r"(?: \p{Lu}\p{Ll}{1,20}+){1,2}",
        (
            Labeler("given_name", "value", rf"\A{_keyword_pattern(GIVEN_NAMES)}"),
            Labeler("surname", "value", f" {_keyword_pattern(SURNAMES)}"),
            Labeler(
                "institution", "value", no=_keyword_pattern(INSTITUTIONS), trust=0.95
            ),
            Labeler("street", "value", no=_keyword_pattern(STREET_TYPES), trust=0.95),
            *_context_labelers(PERSON_CUES, reach=4),
        ),
        clue=None,
    ),
)
