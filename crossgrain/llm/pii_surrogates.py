"""Column expressions that generate PII surrogates of the same kind, script, gender and format."""

import hashlib
import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossgrain.llm.columns import evaluate_once, constant_array
from crossgrain.llm.pii_detection import GIVEN_NAMES, KEY_PREFIX, with_luhn_check_digit


def _code_points(first: str, count: int) -> str:
    return "".join(chr(ord(first) + offset) for offset in range(count))


# The replacement alphabet for each character class; the first matching class takes precedence.
_ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouy]": "aeiou",
    "[à-æè-ïò-öø-ü]": "áàâäéèêíîóôöúü",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": _code_points("ب", 19),
    r"\p{IsHebrew}": _code_points("א", 27),
    r"\p{IsDevanagari}": _code_points("क", 37),
    r"\p{IsHan}": _code_points("一", 128),
    r"\p{IsHangul}": _code_points("가", 128),
    r"\p{IsHiragana}": _code_points("あ", 80),
    r"\p{IsKatakana}": _code_points("ア", 80),
    r"\p{L}": "bcdfghklmnprstvz",
}
# Gender-specific suffixes of Russian, Polish, Czech and Greek surnames.
_GENDERED_ENDING = (
    "(?<=..)(?:[ое]ва?|ина?|ский|ская|[oe]va?|ski|ska|ová|ος|ου|ης|η|ας|α)$"
)
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"
# Kinds that can be written with or without separators.
_KINDS_WITH_SEPARATORS = ["card", "iban", "ssn", "phone"]
_CASE_INSENSITIVE_KINDS = ["email", "ipv6"]
# Surrogates preserve these prefixes because they identify the issuer or country, not the person.
_PRESERVED_PREFIXES = {
    "card": "^.",
    "iban": "^....",
    "phone": "^0",
    "secret": f"^{KEY_PREFIX}",
}


def normalise_mention(kind: Column, mention: Column) -> Column:
    """Lowercase a mention or strip its separators and phone country code, depending on its kind."""
    digits = F.regexp_replace(mention, f"{_COUNTRY_CODE}|[^0-9A-Z]", "")
    case_normalised = F.when(
        kind.isin(_CASE_INSENSITIVE_KINDS), F.lower(mention)
    ).otherwise(mention)
    return F.when(kind.isin(_KINDS_WITH_SEPARATORS), digits).otherwise(case_normalised)


def format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the original mention's case, separators and country code to its surrogate."""
    characters = F.split(surrogate, "")
    separators = F.split(F.regexp_replace(mention, _COUNTRY_CODE, ""), "[0-9A-Z]")
    interleaved = F.zip_with(
        separators, characters, lambda sep, digit: F.concat_ws("", sep, digit)
    )
    number = F.concat(
        F.regexp_extract(mention, _COUNTRY_CODE, 0), F.array_join(interleaved, "")
    )
    case_matched = F.array_join(
        F.zip_with(F.split(mention, ""), characters, _match_case), ""
    )
    formatted = F.when(kind.isin(_KINDS_WITH_SEPARATORS), number).when(
        kind.isin(_CASE_INSENSITIVE_KINDS), case_matched
    )
    return formatted.otherwise(surrogate)


def generate_candidate(
    key: bytes, kind: Column, value: Column, attempt: Column, extra_length: int
) -> Column:
    """Generate a candidate surrogate for an entity, seeded by ``key`` and ``attempt``.

    A nonzero ``extra_length`` adds that many characters or, for IPv4, allows any address. This
    expands the value space when a format is too short to give every entity a unique surrogate.
    """
    prefix_exprs = (
        F.when(kind == k, F.regexp_extract(value, p, 0))
        for k, p in _PRESERVED_PREFIXES.items()
    )
    prefix = F.coalesce(*prefix_exprs, F.lit(""))
    suffix = F.when(
        kind == "surname", F.regexp_extract(value, _GENDERED_ENDING, 0)
    ).otherwise(F.regexp_extract(value, "@.*", 0))
    stem_length = F.length(value) - F.length(prefix) - F.length(suffix)
    stem = F.substring(value, F.length(prefix) + 1, stem_length)
    # Seed surnames by stem so relatives still share one, just as related emails share a domain.
    seed = _hmac_sha256(
        key, kind, F.when(kind == "surname", stem).otherwise(value), attempt
    )
    padded_stem = F.rpad(
        stem, stem_length + extra_length, F.regexp_extract(stem, r".*([\p{L}\p{N}])", 1)
    )
    domain = F.regexp_extract(value, r"@.*\.", 0)

    def finalise(candidate: Column) -> Column:
        surrogate_domain = _scramble_text(domain, _hmac_sha256(key, domain))
        return (
            F.when(
                kind == "email",
                F.concat(
                    candidate, surrogate_domain, F.substring_index(value, ".", -1)
                ),
            )
            .when(kind == "card", with_luhn_check_digit(candidate))
            .when(kind == "iban", _with_iban_check_digits(candidate))
            .otherwise(F.concat(candidate, suffix))
        )

    return (
        F.when(kind == "given_name", _build_given_name_map(key)[value])
        .when(kind == "ipv4", _generate_ip_address(value, seed, extra_length))
        .otherwise(
            evaluate_once(F.concat(prefix, _scramble_text(padded_stem, seed)), finalise)
        )
    )


def _hmac_sha256(key: bytes, *parts: Column) -> Column:
    """Compute the HMAC-SHA256 of ``parts``, keyed with the SHA-512 digest of ``key``."""
    key_block = hashlib.sha512(key).digest()
    digest = F.concat_ws("\n", *parts).cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in key_block)), digest), 256
            )
        )
    return digest


def _build_given_name_map(key: bytes) -> Column:
    """Map each given name to the next of the same script and gender, in cyclic HMAC order."""
    replacements = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        replacements.update(zip(shuffled, shuffled[1:] + shuffled[:1], strict=True))
    return F.map_from_arrays(
        constant_array(replacements, "string"),
        constant_array(replacements.values(), "string"),
    )


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _pick_character(alphabet: Column, hash_value: Column) -> Column:
    return F.substring(alphabet, F.pmod(hash_value, F.length(alphabet)) + 1, 1)


def _scramble_text(text: Column, seed: Column) -> Column:
    """Substitute characters within their class (digit, vowel, hex, etc.), keeping punctuation."""

    def scramble(params: Column) -> Column:
        def replace_character(character: Column, index: Column) -> Column:
            lowercase = F.lower(character)
            alphabet = F.when(params["is_hex"] & lowercase.rlike("[a-f]"), "abcdef")
            for pattern, letters in _ALPHABETS.items():
                alphabet = alphabet.when(lowercase.rlike(pattern), letters)
            hash_value = F.xxhash64(index, params["seed"])
            replacement = evaluate_once(
                alphabet, lambda letters: _pick_character(letters, hash_value)
            )
            return F.coalesce(
                evaluate_once(
                    replacement, lambda new_char: _match_case(character, new_char)
                ),
                character,
            )

        return F.array_join(F.transform(F.split(text, ""), replace_character), "")

    is_hex = text.rlike(r":|^\p{XDigit}{12,}$")
    return evaluate_once(F.struct(seed.alias("seed"), is_hex.alias("is_hex")), scramble)


def _with_iban_check_digits(iban: Column) -> Column:
    """Set the two check digits after the country code so that the IBAN passes the mod-97 check."""
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_ip_address(value: Column, seed: Column, extra_length: int) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        width = F.lit(0) if extra_length else F.length(original)
        min_value = F.lit([0, 1, 10, 100])[width]
        range_size = F.lit([256, 9, 90, 124])[width]
        return (min_value + F.pmod(F.xxhash64(index, seed), range_size)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")
