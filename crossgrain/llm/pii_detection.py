"""Detect PII using Spark regular expressions.

The kinds are ``email``, ``card``, ``iban``, ``ssn``, ``ipv4``, ``ipv6``, ``phone``, ``secret``,
``given_name`` and ``surname``. A person is recognised by a title or a listed given name before a
capitalised word. Each part of that name is then matched anywhere in the same text.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossgrain.llm.columns import evaluate_once

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Carmen Claire Elizabeth Emily Emma Helga Isabel Jane Jennifer Julia "
        "Laura Linda Lucía Maria Marie Mary Olivia Patricia Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Andrew Carlos Charles Daniel David François George Hans James John José Joseph Juan "
        "Klaus Luis Michael Paul Pedro Peter Pierre Richard Robert Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics that precede a surname.
TITLES = "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
# Access key prefixes used by some public services.
KEY_PREFIX = "(?:AKIA|ASIA|gh[opsu]_|sk_live_)"

_HEX = r"\p{XDigit}{1,4}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# The regex for each kind. If several match at the same position, the first takes precedence.
_PATTERNS_BY_KIND = {
    "email": (
        r"[._%+-]*+[\p{L}\p{N}][\p{L}\p{N}._%+-]*+"
        r"@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}(?<=\p{L})"
    ),
    "iban": r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ipv6": rf"(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}",
    "card": r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\d){7,14}"
    ),
}
_SECRET = (
    rf"{KEY_PREFIX}[0-9A-Za-z]{{16,}}+"
    r"|(?<=[=: \"'])(?=[A-Za-z_+/-]*+\d)"
    r"(?<=(?i:password|passwd|secret|token|api_?key)[\"']? ?[=:] ?[\"']?)[\w+/-]{8,}+"
)
_NUMBERS = "|".join(
    pattern for kind, pattern in _PATTERNS_BY_KIND.items() if kind != "email"
)
_NON_NAME_PATTERN = (
    rf"(?<!\w)(?:(?<![\p{{L}}\p{{N}}.%+-]){_PATTERNS_BY_KIND['email']}"
    rf"|(?=[\d+(]|[A-Z]{{2}}\d|{_HEX}:)(?<!\d\.)(?:{_NUMBERS})(?!\w|\.\d)|{_SECRET})"
)
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_PERSON = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?=\p{{L}}++\.? \p{{Lu}})"
    rf"(?:(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(_ALL_GIVEN_NAMES)}) ){{1,4}}"
    rf"{_CAPITALISED}(?:-{_CAPITALISED})?(?!\p{{L}})"
)


def extract_name_parts(text: Column) -> Column:
    """Return the distinct parts of all person names in a text, joined by ``|``."""
    person_names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 0), " ")
    return F.array_join(
        F.array_except(F.split(person_names, r"\.? |-"), F.lit(["", *TITLES])), "|"
    )


def build_mention_pattern(name_parts: Column) -> Column:
    """Build the regex for all PII mentions in a text, given its ``extract_name_parts`` result."""

    def build_pattern(names: Column) -> Column:
        prefix = F.lit(rf"{_NON_NAME_PATTERN}|(?<!\p{{L}})(?:")
        suffix = F.lit(r")(?!\p{L})")
        return F.when(names == "", _NON_NAME_PATTERN).otherwise(
            F.concat(prefix, names, suffix)
        )

    return evaluate_once(name_parts, build_pattern)


def with_luhn_check_digit(number: Column) -> Column:
    """Replace the last digit of a card number with a valid Luhn check digit."""
    digits = F.left(number, F.length(number) - 1)

    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(digits), ""), to_luhn_value)
    total = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def classify_mention(mention: Column) -> Column:
    """Return the kind of a mention, or null for a card-like number that fails the Luhn check."""
    digits = F.regexp_replace(mention, r"\D", "")
    kind = F.when(mention.isin(_ALL_GIVEN_NAMES), "given_name")
    for name, pattern in {**_PATTERNS_BY_KIND, "surname": _CAPITALISED}.items():
        validated_kind = (
            F.when(with_luhn_check_digit(digits) == digits, name)
            if name == "card"
            else name
        )
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), validated_kind)
    return kind.otherwise("secret")
