"""PII definitions: rule-based formats, candidate span patterns, and the labelers that vote on them.

Conditions are SQL expressions over a match ``m``, with its ``value`` and the text ``before`` and
``after`` it. Patterns use possessive quantifiers and match only from the start of a character run,
so they run in linear time and do not grow the stack, regardless of run length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from rowloom.functions.sql import literal
from rowloom.llm.spans import let


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes for (or ``against``) a span if its condition holds, or abstains."""

    name: str
    condition: str
    against: bool = False


@dataclass(frozen=True)
class PiiKind:
    """A PII category, defined by the leftmost, non-overlapping pattern matches that satisfy ``valid``.

    With labelers, matches are candidates to vote on. Without any, they are always treated as PII.
    ``hint`` is a cheaper prefilter regex that must match within every valid match.
    """

    name: str
    pattern: str
    hint: str = "[0-9]"
    valid: str = "true"
    labelers: Sequence[Labeler] = ()


def _regex_alternation(entries: str) -> str:
    return "(?:" + "|".join(entry.replace("_", " ") for entry in entries.split()) + ")"


def regex_labeler(name: str, pattern: str, against: bool = False) -> Labeler:
    """Create a labeler for spans that fully match a regular expression."""
    return Labeler(name, f"m.value RLIKE {literal(f'^(?:{pattern})$')}", against)


def gazetteer_labeler(
    name: str, token_pattern: str, entries: str, against: bool = False
) -> Labeler:
    """Create a labeler for spans with a ``token_pattern`` match in the gazetteer, ignoring case."""
    tokens = f"regexp_extract_all(lower(m.value), {literal(token_pattern)}, 0)"
    gazetteer = f"array({', '.join(map(literal, entries.lower().split()))})"
    return Labeler(name, f"arrays_overlap({tokens}, {gazetteer})", against)


def context_labeler(name: str, cues: str, against: bool = False) -> Labeler:
    """Create a labeler for spans that follow a context cue, with at most two filler words in between."""
    pattern = rf"(?iU)(?<!\p{{L}}){_regex_alternation(cues)}(?:\W+{_regex_alternation(_JOINING_WORDS)}){{0,2}}\W*\z"
    return Labeler(name, f"m.before RLIKE {literal(pattern)}", against)


_DIGITS = "regexp_replace(m.value, '[^0-9]+', '')"
_LUHN_TERM = "if(i % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))"
_LUHN_TERMS = f"transform(split(reverse(digits), ''), (digit, i) -> int({_LUHN_TERM}))"
_IS_CARD = let(
    "digits",
    _DIGITS,
    f"""if(length(digits) >= 13 AND length(digits) <= 19,
           aggregate({_LUHN_TERMS}, 0, (total, term) -> total + term) % 10 = 0, false)""",
)
_OCTET = "(?>0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9]))"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

RULE_BASED_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        valid=f"m.value RLIKE '^{_OCTET}(?:[.]{_OCTET}){{3}}$'",
    ),
    PiiKind("card", "[0-9](?:[ -]?[0-9])++", valid=_IS_CARD),
    PiiKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", valid=f"{_DIGITS} RLIKE '^.{{9,15}}$'"
    ),
)

# Whitespace-separated word lists. In cue lists, an underscore represents a space.
_JOINING_WORDS = "at de es est id is ist me no nr number on to us"
_GIVEN_NAMES = """Ahmed Ali Ana Andrea Anna Anne Antonio Barbara Carlos Carmen Chen Daniel David
    Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel James Jane Jean Jennifer John Jorge
    José Juan Julia Klaus Laura Linda Luis Manuel Maria María Marie Mark Mary Michael Michel
    Mohammed Olga Patricia Paul Pedro Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan
    Thomas Ursula Wei William"""
_FAMILY_NAMES = """Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia
    García González Johnson Jones Khan Kim Kumar Lee Li López Martin Martínez Meyer Miller Moreau
    Müller Nguyen Patel Pérez Petit Rodríguez Rossi Sánchez Santos Schmidt Schneider Silva Singh
    Smith Taylor Wagner Wang Weber Williams Wilson Zhang"""
_NAME_CUES = """Author Contact Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Name Named Nom
    Nombre Patient Prof Regards Señor Señora Signed Sincerely Sr Sra"""
_INSTITUTION_WORDS = """Association Avenue Bank City College Company Corporation County Foundation
    Hospital Hotel Inc Institute Licence License Ltd Museum Park River Road School Software States
    Street University"""
_STREET_WORDS = """Allee Ave Avenida Avenue Blvd Boulevard Calle Court Drive Lane Place Plaza Rd
    Road Rue Square St Straße Street Terrace Way Weg"""
_ADDRESS_CUES = (
    "address adresse deliver dirección habite live lives living resides ship vive wohnt"
)
_SECRET_CUES = "apikey authorization bearer credential key passwd password secret token"
_KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ ghs_ glpa rk_l sk_l sk_t xoxb xoxp"
_NUMBER_CUES = """account call card carte cell compte cuenta fax iban karte konto mobile passport
    phone social_security ssn tarjeta tax tel telefon teléfono téléphone"""
_PUBLIC_CUES = (
    "build checksum commit doi hash invoice isbn issn md5 order sha1 sha256 version"
)
# Prefixes of the major card networks, and common IBAN country codes.
_ISSUERS = (
    "34 37 40 41 42 43 44 45 46 47 48 49 51 52 53 54 55 AT BE CH DE ES FR GB IT NL PT"
)

_CAPITALIZED = r"\p{Lu}\p{Ll}++"

MODEL_BASED_KINDS = (
    PiiKind(
        "secret",
        "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        valid="m.value RLIKE '[0-9]' AND m.value RLIKE '[A-Za-z]'",
        labelers=(
            regex_labeler(
                "key_format",
                "[0-9a-fA-F]{32,}+|[A-Z0-9]{20}|(?:[a-z]++[_-]){1,2}[^_-]{24,}+",
            ),
            regex_labeler("slug", "(?:[A-Za-z]++[_-]){3}.*", against=True),
            gazetteer_labeler("key_prefix", "^.{4}", _KEY_PREFIXES),
            context_labeler("secret_cue", _SECRET_CUES),
            context_labeler("public_cue", _PUBLIC_CUES, against=True),
        ),
    ),
    PiiKind(
        "number",
        r"(?<![\w+(])(?:[A-Z]{2}|\()?[0-9](?:(?:\) ?|[ .-])?[0-9]){6,}+",
        valid=r"m.after NOT RLIKE r'^\w'",
        labelers=(
            regex_labeler(
                "personal_format",
                r"\d{3}-\d\d-\d{4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
                r"|\d{4}(?:[ -]\d{4}){3}|[A-Z]{2}[\d ]{13,40}",
            ),
            regex_labeler(
                "date_or_amount",
                r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d++\.\d++",
                against=True,
            ),
            gazetteer_labeler("issuer_prefix", "^..(?=.{13})", _ISSUERS),
            context_labeler("number_cue", _NUMBER_CUES),
            context_labeler("public_cue", _PUBLIC_CUES, against=True),
        ),
    ),
    PiiKind(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALIZED}){{2,4}}(?:, [\p{{L}} ]{{0,30}}[0-9]{{5}}\b)?",
        labelers=(
            regex_labeler("postal_code", r".*\d{5}"),
            gazetteer_labeler("street_word", r"\p{L}+", _STREET_WORDS),
            context_labeler("address_cue", _ADDRESS_CUES),
        ),
    ),
    PiiKind(
        "name",
        rf"{_CAPITALIZED}(?= \p{{Lu}})(?<!{_regex_alternation(_NAME_CUES)})"
        rf"(?: \p{{Lu}}\.)?(?: {_CAPITALIZED}){{1,3}}",
        hint=rf"{_CAPITALIZED} \p{{Lu}}",
        labelers=(
            regex_labeler(
                "family_ending",
                r".*\p{L}{3}(?:berg|ini|mann|ova|ski|sen|son|stein|vich)",
            ),
            gazetteer_labeler("given_name", r"(?<!\p{L})\p{L}++(?= )", _GIVEN_NAMES),
            gazetteer_labeler("family_name", r"(?<= )\p{L}+", _FAMILY_NAMES),
            gazetteer_labeler(
                "institution", r"\p{L}+", _INSTITUTION_WORDS, against=True
            ),
            context_labeler("name_cue", _NAME_CUES),
        ),
    ),
)

PII_KINDS = (*RULE_BASED_KINDS, *MODEL_BASED_KINDS)

# Span features that the final classifier uses in addition to the labeler votes.
SPAN_FEATURES = (
    r"m.before RLIKE r'[:=]\W{0,3}\z'",
    r"m.before RLIKE r'[\x22\x27]\z' AND m.after RLIKE r'^[\x22\x27]'",
    r"m.before RLIKE r'[/#]\z' OR m.after RLIKE r'^(?:/|\.\w)'",
    r"m.before RLIKE r'(?:[.!?] |\n)\z'",
    "m.value RLIKE '[.-]'",
    "length(m.value) >= 12",
    "length(m.value) >= 32",
)
