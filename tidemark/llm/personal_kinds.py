"""PII type definitions and the rules that the labeling functions use for each type.

Patterns are Java regular expressions. They use possessive quantifiers and match only from the start of a character
run, so scanning any text takes linear time and constant stack space. Checks are SQL expressions over the matched text
``hit.value``.
"""

from __future__ import annotations

from dataclasses import dataclass

from tidemark.functions.text import literal, full_match

NEVER_MATCH = "(?!)"


@dataclass(frozen=True)
class PiiType:
    name: str
    # Candidate regex and minimum match length in characters.
    pattern: str
    min_length: int = 0
    # Cheap prefilter regex. A text that does not match it cannot contain a candidate.
    hint: str = "[0-9]"
    # Regex labeling functions: the typical format, and a validation check returning true, false, or null to abstain.
    usual: str = NEVER_MATCH
    check: str = "CAST(NULL AS BOOLEAN)"
    # Whether a candidate that passes the check is reported regardless of the votes.
    check_decides: bool = False
    # Gazetteer labeling functions: patterns found in real PII, and in values that do not identify a person.
    listed: str = NEVER_MATCH
    impersonal: str = NEVER_MATCH
    # Context labeling function: cue words that precede this type of PII.
    cues: str = ""


def any_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """Alice Andrew Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma
    Francisco Hans Isabel Jacques James Jane Javier Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus
    Laura Linda Lucía Lukas Manuel Margaret Maria María Marie Mark Mary Matthew Michael Monika Nathalie Nicolas Olivia
    Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
    Wolfgang"""
# Words that precede a name but are not part of it.
SALUTATIONS = "Contact Dear Dr Frau Hello Herr Hi Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora"
# Capitalised words indicating that a phrase is not a person's name.
NAME_STOPWORDS = """All And Apache Avenue City Commons Company Copyright County Das Der Des Die For General Inc Las Les
    License Los Ltd New North Of Public Reserved Rights Road South States Street The This Und United University With"""
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
ROLE_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
# Cue words indicating that the following number is not PII.
NEGATIVE_CUES = "build chapter doi invoice isbn item order release section serial sku tracking version"

_DIGITS = "regexp_replace(hit.value, '[^0-9]', '')"
# A digit's term in the Luhn sum: itself at even indices from the right, and the digit sum of its double at odd indices.
_LUHN_TERM = (
    "IF(place % 2 = 0, int(digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)])"
)
_LUHN_TERMS = f"transform(regexp_extract_all(reverse(hit.value), '[0-9]', 0), (digit, place) -> {_LUHN_TERM})"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_REPEATED_WORD = literal(r"(?<!\p{L})(\p{L}++) \1(?!\p{L})")

PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        usual=r"[A-Za-z].*\.[A-Za-z]{2,}",
        check="true",
        check_decides=True,
        listed=r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)$",
        impersonal=f"(?i)^{any_word_pattern(ROLE_MAILBOXES)}@",
        cues="contact e-mail email from mail write",
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        usual=r"[1-9][0-9]{1,2}(?:\.(?:0|[12]?[1-9]?[0-9]|[12]0[0-9])){3}",
        check=full_match("hit.value", rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        check_decides=True,
        impersonal=r"^(?:0|127|255)\.",
        cues="address client host ip server",
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        min_length=13,
        usual=r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        check=f"""IF(length({_DIGITS}) BETWEEN 16 AND 19,
            aggregate({_LUHN_TERMS}, 0, (total, term) -> total + term) % 10 = 0, NULL)""",
        check_decides=True,
        # Issuer prefixes of the major card networks.
        listed=r"^(?:3[47]|4|5[1-5]|6011|65).{10,22}$",
        impersonal=r"^([0-9])(?:\1|[ -])++$",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        usual=r"\+[0-9]{1,3}(?:[ .-]\(?[0-9]{2,8}\)?){2,5}",
        check=f"length({_DIGITS}) BETWEEN 8 AND 15",
        check_decides=True,
        cues="call fax mobile phone tel telefon teléfono téléphone",
    ),
    PiiType(
        "local_phone",
        r"(?=[(2-9])(?<![0-9+(.-]|[0-9] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        usual=r"(?:\([0-9]{3}\) |[0-9]{3}-)[2-9][0-9]{2}-[0-9]{4}",
        cues="call fax mobile phone tel",
    ),
    PiiType(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        check=full_match("hit.value", r"(?!000|666|9)...-(?!00)..-(?!0000)...."),
        cues="security social ssn taxpayer",
    ),
    PiiType(
        "address",
        rf"(?=[1-9])(?<![\p{{L}}0-9.-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}+",
        listed=f"{any_word_pattern(STREET_TYPES)}$",
        cues="address deliver live lives resides ship",
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{any_word_pattern(SALUTATIONS)}){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}+(?!\p{{L}})",
        hint=" ",
        check=f"IF(hit.value RLIKE {_REPEATED_WORD}, false, NULL)",
        listed=rf"({any_word_pattern(GIVEN_NAMES)}) (?!\1)",
        impersonal=any_word_pattern(NAME_STOPWORDS),
        cues=f"{SALUTATIONS} name named signed",
    ),
)
