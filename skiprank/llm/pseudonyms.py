"""Format-preserving pseudonymization of PII using only Spark SQL expressions.

Each detected and validated value is encoded as an array of mixed-radix digits. A keyed Feistel
network permutes these arrays, and the result is written back in the original format, with check
digits recomputed where the format has them. As a result, equal values get equal pseudonyms across
documents, distinct values never collide, every pseudonym is itself valid, and the mapping can be
reversed with the key. No lookup table or shuffle is needed.

The key is visible to anyone who can read the job's query plans or event logs. As with any
deterministic pseudonymization, small domains such as dates are vulnerable to frequency analysis.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.functions.text import or_empty
from skiprank.llm.columns import let

# Maps digits and their radices to permuted digits with the same radices.
Permutation = Callable[[Column, Column], Column]

_FEISTEL_ROUNDS = 10
# Maximum number of scans. An invalid match may overlap a valid value, so the text is rescanned.
_SEARCH_PASSES = 4
# Unicode noncharacters: a marker that blocks a match from starting right after it, and its escape.
_BAR, _ESCAPE = chr(0xFDD0), chr(0xFDD1)
_FIRST_DAY = date(1900, 1, 1)
# Factorization of 73,049, the number of days from 1900 to 2099.
_DAY_RADICES = (17, 4297)
# Each cycle-walking step terminates with probability at least 0.39, so this is never reached in practice.
_MAX_CYCLE_WALK_STEPS = 128
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sept?|Oct|Nov|Dec)"
# Latin letters outside the ASCII range.
_ACCENTED_RANGE = "À-ɏ"
# Leading digits of payment card numbers. These do not overlap with plausible years.
_CARD_PREFIX_PATTERN = "(?:2[2-7]|[3-6])"
# Length of a card number written as four 4-digit groups, and of one group plus its separator.
_CARD_CHARS, _GROUP_CHARS = 19, 5

# Country codes by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class PiiFormat:
    """A PII pattern whose ``rewrite(value, permute)`` returns a pseudonym, or null if invalid.

    Formats with the same ``kind`` share a permutation, so a value maps consistently across formats.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Permute only the ASCII letters and digits of the local part, preserving type and case."""
    local_part = F.substring_index(value, "@", 1)
    alnum_pattern = "[0-9A-Za-z]"

    def base_code(code: Column) -> Column:
        return F.coalesce(*(F.when(code >= ord(first), ord(first)) for first in "aA0"))

    def rewrite_local_part(codes: Column) -> Column:
        radices = F.transform(
            codes, lambda code: F.when(code >= ord("A"), 26).otherwise(10)
        )
        permuted = permute(
            F.transform(codes, lambda code: code - base_code(code)), radices
        )
        return _replace_matches(
            local_part,
            F.zip_with(codes, permuted, lambda c, n: F.char(base_code(c) + n)),
            alnum_pattern,
        )

    codes = F.transform(
        F.regexp_extract_all(local_part, F.lit(alnum_pattern), 0),
        lambda char: F.ascii(char),
    )
    return F.concat(
        let(codes, rewrite_local_part), F.substr(value, F.length(local_part) + 1)
    )


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a Luhn-valid card number, preserving the prefix that identifies the network."""
    prefix_len = F.length(F.regexp_extract(value, rf"\A{_CARD_PREFIX_PATTERN}", 0))

    def luhn_checksum(digits: Column) -> Column:
        terms = F.transform(F.reverse(digits), lambda digit, i: digit * (i % 2 + 1))
        return (
            F.aggregate(terms, F.lit(0), lambda acc, n: acc + n + (n > 9).cast("int"))
            % 10
        )

    def append_check_digit(payload: Column) -> Column:
        return F.array_append(
            payload, F.pmod(-luhn_checksum(F.array_append(payload, 0)), 10)
        )

    def rewrite_digits(digits: Column) -> Column:
        payload_len = F.size(digits) - 1
        payload = _permute_tail(
            F.slice(digits, 1, payload_len), payload_len - prefix_len, permute
        )
        return F.when(
            (prefix_len > 0) & (luhn_checksum(digits) == 0),
            _replace_matches(value, let(payload, append_check_digit)),
        )

    return let(_extract_digits(value), rewrite_digits)


def _pseudonymize_card_sequence(run: Column, permute: Permutation) -> Column:
    """Pseudonymize a single card number, or every card number within a run of 4-digit groups."""

    def scan(acc: Column, offset: Column) -> Column:
        card = let(
            F.substring(run, offset + 1, _CARD_CHARS),
            lambda value: _pseudonymize_card(value, permute),
        )
        skipped = F.substring(run, F.length(acc) + 1, offset - F.length(acc))
        return F.coalesce(
            F.when(F.length(acc) <= offset, F.concat(acc, skipped, card)), acc
        )

    max_offset = F.greatest(F.length(run) - _CARD_CHARS, F.lit(0))
    offsets = F.sequence(F.lit(0), max_offset, F.lit(_GROUP_CHARS))
    return F.aggregate(
        offsets, F.lit(""), scan, lambda acc: F.when(acc != "", F.overlay(run, acc, 1))
    )


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IBAN that passes the mod-97 check, preserving its country code and letters."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def build_iban(account: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
        )
        number = F.array_join(F.transform(chars, lambda char: F.conv(char, 36, 10)), "")
        remainder = F.aggregate(
            _extract_digits(number),
            F.lit(0),
            lambda acc, digit: (10 * acc + digit) % 97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    permuted = let(
        _extract_digits(account),
        lambda digits: _permute_tail(digits, F.size(digits), permute),
    )
    return F.when(
        build_iban(account) == value,
        let(_replace_matches(account, permuted), build_iban),
    )


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    """Permute up to the last ten digits, always preserving the country code."""

    def rewrite_digits(digits: Column) -> Column:
        prefix_len = (
            F.when(value.rlike(r"\A\+[2-9]"), 3)
            .when(value.startswith("+"), 1)
            .otherwise(0)
        )
        return _permute_tail(
            digits, F.least(F.size(digits) - prefix_len, F.lit(10)), permute
        )

    return _replace_matches(value, let(_extract_digits(value), rewrite_digits))


def _pseudonymize_national_phone(value: Column, permute: Permutation) -> Column:
    """Permute all digits except the area code's leading zero."""
    permuted = let(
        _extract_digits(value),
        lambda digits: _permute_tail(digits, F.size(digits) - 1, permute),
    )
    return _replace_matches(value, permuted)


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Permute an SSN within the valid ranges: area 001-899 except 666, group 01-99, serial 0001-9999."""
    area, group, serial = (F.split(value, r"\D")[n].cast("int") for n in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    parts = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        sep = F.substring(value, 4, 1)
        return F.format_string(
            "%03d%s%02d%s%04d", new_area, sep, permuted[1] + 1, sep, permuted[2] + 1
        )

    return F.when(is_valid, let(permute(parts, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")

    def lower_bound(octet: Column) -> Column:
        return F.element_at(F.lit([0, 10, 100]), F.length(octet))

    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
    )
    permuted = permute(
        F.transform(octets, lambda octet: octet.cast("int") - lower_bound(octet)),
        radices,
    )
    return F.concat_ws(
        ".",
        F.zip_with(octets, permuted, lambda o, n: (lower_bound(o) + n).cast("string")),
    )


def date_format(formats_by_pattern: Mapping[str, str]) -> PiiFormat:
    """Build a ``PiiFormat`` for valid dates from 1900 to 2099, given a Spark date format per regex.

    Cycle walking reapplies the permutation until an ambiguous day of month (1 to 12) maps to an
    ambiguous day, or an unambiguous day to an unambiguous one. This keeps 03/04/2020 valid whichever
    field is the month, and ensures the pseudonym of 25/12/2020 is still parsed as day-first.
    """
    num_rows, num_cols = _DAY_RADICES

    def to_date(day: Column) -> Column:
        return F.date_add(F.lit(_FIRST_DAY), day)

    def is_ambiguous(day: Column) -> Column:
        return F.dayofmonth(to_date(day)) <= 12

    def cycle_walk(start: Column, permute: Permutation) -> Column:
        def step(day: Column, iteration: Column) -> Column:
            digits = F.array(F.floor(day / num_cols).cast("int"), day % num_cols)
            next_day = let(
                permute(digits, F.lit([num_rows, num_cols])),
                lambda pair: pair[0] * num_cols + pair[1],
            )
            return F.when(
                (iteration > 0) & (is_ambiguous(day) == is_ambiguous(start)), day
            ).otherwise(next_day)

        steps = F.sequence(F.lit(0), F.lit(_MAX_CYCLE_WALK_STEPS))
        return F.when(
            start.between(0, num_rows * num_cols - 1),
            to_date(F.aggregate(steps, start, step)),
        )

    def rewrite(value: Column, permute: Permutation) -> Column:
        def rewrite_with_format(fmt: Column) -> Column:
            normalized = F.regexp_replace(value, r"Sept\b", "Sep")
            day = F.datediff(
                F.call_function("try_to_date", normalized, fmt), F.lit(_FIRST_DAY)
            )
            return F.call_function(
                "date_format", let(day, lambda d: cycle_walk(d, permute)), fmt
            )

        matching_formats = (
            F.when(_full_match(value, pattern), fmt)
            for pattern, fmt in formats_by_pattern.items()
        )
        return let(F.coalesce(*matching_formats), rewrite_with_format)

    return PiiFormat("date", "|".join(formats_by_pattern), rewrite)


# Spark date format per regex. Slash- or hyphen-separated dates are day-first only if the day exceeds 12.
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d?\.\d\d?\.\d{4}": "d.M.yyyy",
    r"(?:1[3-9]|[23]\d)/\d\d/\d{4}": "dd/MM/yyyy",
    r"(?:1[3-9]|[23]\d)/\d/\d{4}": "dd/M/yyyy",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d?/\d\d?/\d{4}": "M/d/yyyy",
    r"(?:1[3-9]|[23]\d)-\d\d-\d{4}": "dd-MM-yyyy",
    r"\d\d-\d\d-\d{4}": "MM-dd-yyyy",
    rf"{_MONTH_PATTERN} [1-9]\d?, \d{{4}}": "MMMM d, yyyy",
    rf"{_MONTH_PATTERN} 0\d, \d{{4}}": "MMMM dd, yyyy",
    rf"[1-9]\d? {_MONTH_PATTERN} \d{{4}}": "d MMMM yyyy",
    rf"0\d {_MONTH_PATTERN} \d{{4}}": "dd MMMM yyyy",
    rf"{_SHORT_MONTH_PATTERN} [1-9]\d?, \d{{4}}": "MMM d, yyyy",
    rf"{_SHORT_MONTH_PATTERN} 0\d, \d{{4}}": "MMM dd, yyyy",
    rf"[1-9]\d? {_SHORT_MONTH_PATTERN} \d{{4}}": "d MMM yyyy",
    rf"0\d {_SHORT_MONTH_PATTERN} \d{{4}}": "dd MMM yyyy",
    rf"{_SHORT_MONTH_PATTERN}\. \d\d?, \d{{4}}": "MMM. d, yyyy",
    rf"\d\d? {_SHORT_MONTH_PATTERN}\. \d{{4}}": "d MMM. yyyy",
}

_EMAIL_PATTERN = (
    rf"[\w{_ACCENTED_RANGE}.%+-]{{1,64}}+@"
    rf"(?:[0-9A-Za-z{_ACCENTED_RANGE}-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}"
)
# Matching a known length avoids consuming a number after the IBAN. Other countries allow any length.
_IBAN_PATTERN = r"(?=[A-Z]{{2}}\d\d)(?:{}|{})".format(
    "|".join(
        rf"(?:{countries.replace(' ', '|')})\d\d(?:\p{{Zs}}?[0-9A-Z]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ),
    r"\w{4}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?<=\d[A-Z]?)",
)
# A run of digit groups must not consume the year of a following date.
_CARDS_PATTERN = (
    rf"(?={_CARD_PREFIX_PATTERN})\d{{4}}(?:\d{{9,15}}|[ -]\d{{6}}[ -]\d{{4,5}}"
    r"|(?:[\p{Zs}.-]\d{4}){3}(?:[\p{Zs}.-]\d{4}(?![0-9A-Za-z]|[-/]\d\d[-/]))*+)"
)

# If several patterns match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _pseudonymize_email),
    PiiFormat("iban", _IBAN_PATTERN, _pseudonymize_iban),
    PiiFormat("card", _CARDS_PATTERN, _pseudonymize_card_sequence),
    PiiFormat("ssn", r"\d{3}(?:-\d\d-| \d\d )\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ip",
        rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone", r"\(0\d{1,4}\) ?\d{3,4}[ .-]?\d{3,4}", _pseudonymize_national_phone
    ),
    PiiFormat("phone", r"\+[1-9](?:[ -]?\(?\d\)?){7,14}", _pseudonymize_phone),
    date_format(DATE_FORMATS),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    undo: bool = False,
) -> DataFrame:
    """Replace PII throughout ``text`` with pseudonyms, and list the kinds found in ``pii_kinds``.

    The default formats cover email addresses, card numbers, IBANs, SSNs, phone numbers, IPv4
    addresses and dates. Non-PII text and matches that fail validation, such as February 30, are
    left unchanged, but a valid value starting inside an invalid match is still detected. A run of
    4-digit groups is scanned for card numbers from left to right, and is listed once.

    With ``undo``, the same key restores the original values. Restored dates may gain or lose
    leading zeros or have the month spelled out. A group that precedes a card number and has a valid
    card prefix is mistaken for the start of the card 10% of the time.

    Null text stays null and has no kinds. All rows and other columns are preserved, except that an
    existing ``pii_kinds`` column is overwritten. Empty input returns no rows.
    """
    if not key:
        raise InputError("pseudonyms need a key")
    # A match must not be adjacent to letters or digits, except for a trailing time or phone extension.
    pattern = "|".join(fmt.pattern for fmt in formats)
    pattern = (
        rf"(?<![0-9A-Za-z{_BAR}])(?:{pattern})(?!(?!T\d\d:|(?:x|ext\.?)\d)[0-9A-Za-z])"
    )
    text = F.col("text")

    def try_format(value: Column, fmt: PiiFormat) -> Column:
        def permute(digits: Column, radices: Column) -> Column:
            return feistel_permute(digits, radices, f"{fmt.kind}|{key}", undo)

        result = F.struct(F.lit(fmt.kind).alias("kind"), fmt.rewrite(value, permute))
        is_match = _full_match(value, fmt.pattern)
        return F.when(is_match, result.cast("struct<kind: string, pseudonym: string>"))

    def resolve_match(value: Column) -> Column:
        def build_replacement(result: Column) -> Column:
            is_valid = F.isnotnull(result.pseudonym)
            return F.struct(
                F.coalesce(result.pseudonym, value).alias("text"),
                F.when(is_valid, value)
                .otherwise(F.concat(F.lit(_BAR), value))
                .alias("barred"),
                F.when(is_valid, result.kind).alias("kind"),
            )

        return let(
            F.coalesce(*(try_format(value, fmt) for fmt in formats)), build_replacement
        )

    def run_search_pass(state: Column, pass_number: Column) -> Column:
        """Replace the matches, or mark invalid ones and leave ``pii_kinds`` null to trigger a retry."""

        def apply_replacements(results: Column) -> Column:
            is_final = (pass_number == _SEARCH_PASSES) | F.forall(
                results.kind, lambda kind: kind.isNotNull()
            )
            replacements = F.when(is_final, results.text).otherwise(results.barred)
            rewritten = F.when(
                F.size(results) > 0, _replace_matches(state.text, replacements, pattern)
            )
            kinds = F.when(is_final, F.array_compact(results.kind))
            return _result_struct(rewritten.otherwise(state.text), kinds)

        # Cheap prefilter: every PII value contains a digit or "@", and most texts contain neither.
        matches = F.regexp_extract_all(state.text, F.lit(pattern), 0)
        matches = F.when(state.text.rlike("[0-9@]"), matches).otherwise(F.array())
        results = F.transform(matches, resolve_match)
        return F.when(
            F.isnull(state.pii_kinds), let(results, apply_replacements)
        ).otherwise(state)

    def strip_markers(state: Column) -> Column:
        stripped = F.regexp_replace(state.text, f"({_BAR}){_ESCAPE}|{_BAR}", "$1")
        has_markers = state.text.contains(_BAR)
        return _result_struct(
            F.when(has_markers, stripped).otherwise(state.text), state.pii_kinds
        )

    initial_state = _result_struct(
        F.replace(text, F.lit(_BAR), F.lit(_BAR + _ESCAPE)), F.lit(None)
    )
    final_state = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SEARCH_PASSES)),
        initial_state,
        run_search_pass,
        strip_markers,
    )
    with_result = docs.withColumn("pii_kinds", final_state)
    return with_result.withColumns(
        {name: F.col("pii_kinds")[name] for name in ("text", "pii_kinds")}
    )


def feistel_permute(
    digits: Column, radices: Column, key: str, undo: bool = False
) -> Column:
    """Apply a keyed Feistel permutation to an array of mixed-radix digits.

    The two halves are the even and odd positions. Each round shifts every digit in one half, modulo
    its radix, by a SHA-256 hash of the key, radices, round number, position and the other half.
    """
    rounds = F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS))

    def apply_rounds(radices: Column) -> Column:
        def apply_round(state: Column, round_num: Column) -> Column:
            other_half = F.filter(state, lambda _, pos: (pos + round_num) % 2 == 1)

            def shift_digit(digit: Column, pos: Column) -> Column:
                inputs = F.concat(F.array(round_num, pos), radices, other_half).cast(
                    "array<string>"
                )
                digest = F.sha2(F.concat_ws("|", F.lit(key), inputs), 256)
                shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
                shifted = F.pmod(
                    digit - shift if undo else digit + shift, F.get(radices, pos)
                )
                return F.when(
                    (pos + round_num) % 2 == 0, shifted.cast("int")
                ).otherwise(digit)

            return F.transform(state, shift_digit)

        return F.aggregate(
            F.reverse(rounds) if undo else rounds,
            digits.cast("array<int>"),
            apply_round,
        )

    return let(radices, apply_rounds)


def _result_struct(text: Column, kinds: Column) -> Column:
    return F.struct(text.alias("text"), kinds.cast("array<string>").alias("pii_kinds"))


def _full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _permute_tail(digits: Column, count: Column, permute: Permutation) -> Column:
    """Permute the last ``count`` decimal digits."""
    prefix_len = F.size(digits) - count
    tail = permute(
        F.slice(digits, prefix_len + 1, count), F.array_repeat(F.lit(10), count)
    )
    return F.concat(F.slice(digits, 1, prefix_len), tail)


def _replace_matches(
    text: Column, replacements: Column, pattern: str = r"\d"
) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.split(text, pattern)
    replacements = replacements.cast("array<string>")
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, repl: F.concat(segment, or_empty(repl)),
        ),
        "",
    )
