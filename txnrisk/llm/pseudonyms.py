"""Replace personal data (PII) with keyed, format-preserving pseudonyms.

Each value is validated, encoded as mixed-radix digits, and permuted by a Feistel network whose round function is keyed
SHA-256. The mapping is one-to-one and preserves format and length, so equal values still match across documents,
distinct values never collide, offsets stay valid, and anyone with the key can reverse it. This is pseudonymisation,
not a certified cipher. The key is part of the query plan, so protect plans and event logs as you would the key.

Uses only built-in Spark expressions and requires no shuffle.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import first_match
from txnrisk.llm.documents import let, with_fields
from txnrisk.llm.spans import prefix_scan

SECRET_KEY_CONF = "spark.txnrisk.pseudonymSecret"

_FEISTEL_ROUNDS = 10
# The 73,049 days of the years 1900 to 2099, encoded as two mixed-radix digits.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Inclusive character ranges. Each character of an email's local part is replaced by one from the same range.
_ALPHABETS = (
    "09",
    "az",
    "AZ",
    "àö",
    "ÀÖ",
    "øþ",
    "ØÞ",
    "αω",
    "ая",
    "АЯ",
    "ぁゖ",
    "ァヺ",
    "一龥",
    "가힣",
)
_NUMBER_START = r"(?<![\p{L}\p{N}])(?<!\d\.)"
_NUMBER_END = r"(?![\p{L}\p{N}]|\.\d)"

Permute = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex, boundary lookarounds, and a pseudonym function that returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Permute], Column]
    before: str = _NUMBER_START
    after: str = _NUMBER_END


def _pseudonymise_email(value: Column, permute: Permute) -> Column:
    """Permute each local-part character within its alphabet, identically for upper and lower case. Keep the domain."""

    def make_alphabet(low: Column, size: int) -> Column:
        return F.struct(low.alias("low"), F.lit(size).alias("radix"))

    def encode_character(code_point: Column) -> Column:
        ranges = [(ord(first), ord(last)) for first, last in _ALPHABETS]
        cases = [
            (code_point.between(low, high), make_alphabet(F.lit(low), high - low + 1))
            for low, high in ranges
        ]
        return let(
            first_match(cases, make_alphabet(code_point, 1)),
            lambda alphabet: alphabet.withField("digit", code_point - alphabet["low"]),
        )

    def permute_characters(characters: Column) -> Column:
        code_points = F.zip_with(
            characters["low"], permute(characters["digit"], characters["radix"]), add
        )
        encoded = F.array_join(
            F.transform(
                code_points, lambda code_point: F.lpad(F.hex(code_point), 8, "0")
            ),
            "",
        )
        return F.decode(F.unhex(encoded), "UTF-32")

    local_part = F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit("."), 0)
    characters = F.transform(
        local_part, lambda character: let(F.ascii(character), encode_character)
    )
    return F.concat(
        let(characters, permute_characters),
        F.lit("@"),
        F.substring_index(value, "@", -1),
    )


def _pseudonymise_card(value: Column, permute: Permute) -> Column:
    return F.when(
        _luhn_remainder(_extract_digits(value)) == 0,
        _pseudonymise_long_number(value, permute),
    )


def _pseudonymise_long_number(value: Column, permute: Permute) -> Column:
    """Permute all digits but the last, which is recomputed to preserve the Luhn remainder.

    Valid card numbers therefore map to valid card numbers, and other numbers never do.
    """

    def append_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(
            _luhn_remainder(_extract_digits(value))
            - _luhn_remainder(F.array_append(payload, 0)),
            F.lit(10),
        )
        return _replace_digits(value, F.array_append(payload, check_digit))

    return let(
        _permute_digits(F.left(value, F.length(value) - 1), permute), append_check_digit
    )


def _pseudonymise_iban(value: Column, permute: Permute) -> Column:
    """Permute the account digits and recompute the check digits, preserving the country code and any letters."""
    country = F.left(value, F.lit(2))
    account = F.substring(value, 5, 64)

    def build_iban(bban: Column) -> Column:
        def accumulate_mod97(remainder: Column, character: Column) -> Column:
            number = F.conv(character, 36, 10).cast("int")
            return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

        characters = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit(r"\w"), 0
        )
        return F.format_string(
            "%s%02d%s",
            country,
            98 - F.aggregate(characters, F.lit(0), accumulate_mod97),
            bban,
        )

    return F.when(
        build_iban(account) == value,
        let(_replace_digits(account, _permute_digits(account, permute)), build_iban),
    )


def _pseudonymise_ssn(value: Column, permute: Permute) -> Column:
    """Map a valid SSN to another valid SSN: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + F.when(permuted[0] >= 665, 2).otherwise(1),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    return F.when(is_valid, let(permute(digits, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymise_phone(value: Column, permute: Permute) -> Column:
    """Permute a phone number's digits, preserving the world zone (the first digit after a plus).

    A North American number gets the same pseudonym with or without +1.
    """
    zone = F.regexp_extract(value, r"^(\+\d)?", 1)
    number = F.substring(value, F.length(zone) + 1, 64)
    return F.concat(zone, _replace_digits(number, _permute_digits(number, permute)))


def _pseudonymise_ip_address(value: Column, permute: Permute) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.element_at(F.lit([0, 10, 100]), F.length(octet))
    )
    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
    )
    digits = F.zip_with(
        octets, lower_bounds, lambda octet, low: octet.cast("int") - low
    )
    is_valid = F.forall(
        octets, lambda octet: (octet.cast("int") <= 255) & ~octet.rlike(r"^0\d")
    )
    return F.when(
        is_valid,
        F.array_join(
            F.zip_with(permute(digits, radices), lower_bounds, add).cast(
                "array<string>"
            ),
            ".",
        ),
    )


def _pseudonymise_date(layout: str, value: Column, permute: Permute) -> Column:
    """Map a valid date from 1900 to 2099 to another in that range, consistently across date formats."""
    high_radix, low_radix = _DAY_RADICES
    epoch = F.lit(_FIRST_DAY).cast("date")
    fields = (
        F.substring(value, layout.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    )

    def permute_date(day_offset: Column) -> Column:
        permuted = permute(
            F.array((day_offset / low_radix).cast("int"), day_offset % low_radix),
            F.lit([high_radix, low_radix]),
        )
        formatted = let(
            permuted,
            lambda digits: F.date_format(
                F.date_add(epoch, digits[0] * low_radix + digits[1]), layout
            ),
        )
        return F.when(day_offset.between(0, high_radix * low_radix - 1), formatted)

    return let(
        F.datediff(F.concat_ws("-", *fields).try_cast("date"), epoch), permute_date
    )


_LONG_NUMBER_PATTERN = (
    r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
)
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
)
_INTERNATIONAL_PHONE_PATTERN = (
    r"\+\d{1,3} ?\(\d{1,4}\)(?:[ -]?\d){6,10}|\+\d(?:[ -]?\d){7,14}"
)
_MAILBOX_CHAR_PATTERN = r"[\p{L}\p{N}._%+-]"

# If a value matches several formats, the first one whose validation passes is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        _MAILBOX_CHAR_PATTERN + r"{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}",
        _pseudonymise_email,
        f"(?<!{_MAILBOX_CHAR_PATTERN})",
        "",
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiFormat("card", _LONG_NUMBER_PATTERN, _pseudonymise_card),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "phone",
        f"{_NORTH_AMERICAN_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}",
        _pseudonymise_phone,
    ),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d",
        partial(_pseudonymise_date, "yyyy-MM-dd"),
        after=r"(?!\d)",
    ),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", partial(_pseudonymise_date, "MM/dd/yyyy")),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_pseudonymise_date, "dd.MM.yyyy")),
)
# Append this format to also cover mistyped card numbers, at the cost of replacing order numbers and timestamps too.
ANY_LONG_NUMBER = PiiFormat("number", _LONG_NUMBER_PATTERN, _pseudonymise_long_number)


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    reverse: bool = False,
) -> DataFrame:
    """Replace the PII in `text`, or restore it if `reverse` is set, and add `n_pseudonyms` and `pseudonyms`.

    Each pseudonym has zero-based `start` and `end` character offsets, a `replacement` and a `kind`. Values that fail
    validation are unchanged, as are null and empty texts. Duplicate rows get the same result, and other columns are
    passed through.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key")
    text = F.col("text")
    secret = hashlib.sha256(key.encode()).hexdigest()
    combined_pattern = "|".join(
        f"{fmt.before}(?:{fmt.pattern}){fmt.after}" for fmt in formats
    )

    def pseudonymise_match(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            pseudonym = fmt.pseudonym(
                value, partial(_feistel_permute, f"{secret}|{fmt.kind}", reverse)
            )
            with_kind = let(
                pseudonym, lambda x: F.when(x.isNotNull(), F.array(x, F.lit(fmt.kind)))
            )
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), with_kind)

        return F.coalesce(*map(try_format, formats), F.array(value, F.lit(None)))

    def apply_replacements(replacements: Column) -> Column:
        def build_result(segments: Column) -> Column:
            def build_span(value: Column, end: Column) -> Column:
                start = (end - F.length(value[0])).alias("start")
                return F.struct(
                    start,
                    end.alias("end"),
                    value[0].alias("replacement"),
                    value[1].alias("kind"),
                )

            spans = F.zip_with(
                replacements,
                prefix_scan(F.transform(segments, F.length), add),
                build_span,
            )
            valid_spans = F.filter(spans, lambda span: span["kind"].isNotNull())
            return F.struct(
                F.array_join(segments, "").alias("text"),
                valid_spans.alias("pseudonyms"),
            )

        text_segments = F.zip_with(
            F.split(text, combined_pattern),
            replacements,
            lambda prefix, value: F.concat_ws("", prefix, value[0]),
        )
        return F.when(F.size(replacements) > 0, let(text_segments, build_result))

    def build_output_columns(result: Column) -> dict[str, Column]:
        pseudonyms = F.coalesce(result["pseudonyms"], F.array())
        return {
            "text": F.coalesce(result["text"], text),
            "n_pseudonyms": F.size(pseudonyms),
            "pseudonyms": pseudonyms,
        }

    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(combined_pattern), 0), pseudonymise_match
    )
    return with_fields(
        docs,
        F.when(text.rlike("[0-9@]"), let(replacements, apply_replacements)),
        build_output_columns,
    )


def _feistel_permute(
    secret: str, reverse: bool, digits: Column, radices: Column
) -> Column:
    """Apply a keyed permutation. Rounds alternately shift the even- and odd-indexed digits by a hash of the other half."""
    rounds = list(range(_FEISTEL_ROUNDS))

    def apply_round(bases: Column, state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_index % 2)
        seed = F.concat_ws(
            "|",
            F.lit(secret),
            round_index.cast("string"),
            bases.cast("string"),
            fixed_half.cast("string"),
        )

        def shift_digit(round_seed: Column, digit: Column, index: Column) -> Column:
            shift = F.conv(
                F.left(
                    F.sha2(F.concat(round_seed, index.cast("string")), 256), F.lit(15)
                ),
                16,
                10,
            ).cast("long")
            shifted = F.pmod(
                digit - shift if reverse else digit + shift, bases[index]
            ).cast("int")
            return F.when(index % 2 == round_index % 2, shifted).otherwise(digit)

        return let(
            seed,
            lambda round_seed: F.transform(
                state, lambda digit, index: shift_digit(round_seed, digit, index)
            ),
        )

    round_order = F.lit(rounds[::-1] if reverse else rounds)
    return let(
        radices,
        lambda bases: F.aggregate(
            round_order,
            digits,
            lambda state, round_index: apply_round(bases, state, round_index),
        ),
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _permute_digits(value: Column, permute: Permute) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: permute(digits, F.array_repeat(F.lit(10), F.size(digits))),
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in `value` with `digits`, preserving all other characters."""
    separators = F.split(value, r"\d")
    return F.array_join(
        F.zip_with(
            separators,
            digits,
            lambda sep, digit: F.concat_ws("", sep, digit.cast("string")),
        ),
        "",
    )


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.aggregate(F.transform(F.reverse(digits), apply_weight), F.lit(0), add) % 10
