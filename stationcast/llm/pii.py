"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, colons, URL schemes and keywords associated with an
identifier or an address. A small matcher then expands each anchor to the item's boundaries and validates it. Matchers
only scan runs of a single character class and never backtrack, so the running time is linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.llm.corpus import map_text_batches, with_struct_fields

SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
SPANS_SQL_TYPE = "array<struct<kind: string, start: long, end: long>>"

MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
NAME_CHARACTERS = frozenset(string.ascii_letters + string.digits + "'-")
IPV6_CHARACTERS = string.hexdigits + ":"
IPV6 = re.compile(r"[0-9A-Fa-f:.]*")
HOUSE_NUMBER = re.compile(r"[0-9]{1,5}[A-Za-z]?")
STREET_NAME = re.compile(r"[A-Z].*|[0-9]+(st|nd|rd|th)")
DIGITS = re.compile(r"[0-9]*")
LETTERS_AND_DIGITS = re.compile(r"[A-Za-z0-9]*")
DOMAIN_LABEL = re.compile(r"[A-Za-z0-9-]*")
PHONE_NUMBER = re.compile(r"[ ().0-9-]*")
URL = re.compile(r"[A-Za-z0-9._~:/?#@!$&*+,;=%-]*")
SECRET = re.compile(r"[A-Za-z0-9._~+/=!@#$%^&*-]*")
# Characters allowed between a keyword and its value.
KEYWORD_SEPARATOR = re.compile(r"""[ \t:=#."']{0,8}""")

# Keywords that precede an account number or a credential, and URL query parameters that identify a person.
ACCOUNT_KEYWORDS = (
    "account",
    "account no",
    "account number",
    "acct",
    "routing number",
    "ssn",
    "social security number",
)
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api key",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
)
PII_QUERY_PARAMETERS = frozenset(
    {"email", "user", "username", "user_id", "session", "token", "key", "password"}
)
# English street suffixes, and the maximum number of words in a street name.
STREET_TYPES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Boulevard",
    "Blvd",
    "Lane",
    "Drive",
    "Terrace",
)
MAX_STREET_NAME_WORDS = 3

# (start, end, is_valid) of a candidate match. An invalid candidate still consumes its characters.
Candidate = tuple[int, int, bool] | None


def _scan_forward(pattern: re.Pattern, text: str, start: int) -> int:
    return pattern.match(text, start).end()


def _scan_backward(
    allowed_chars: frozenset[str] | str, text: str, end: int, floor: int
) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _scan_dotted_parts(
    pattern: re.Pattern, text: str, end: int, most: float = float("inf")
) -> tuple[int, int]:
    """Scan up to ``most`` non-empty, dot-prefixed parts and return the end offset and the number of parts."""
    count = 0
    while (
        count < most
        and text.startswith(".", end)
        and (next_end := _scan_forward(pattern, text, end + 1)) > end + 1
    ):
        end, count = next_end, count + 1
    return end, count


def _count_digits(value: str) -> int:
    return sum(map(value.count, string.digits))


def passes_luhn(number: str) -> bool:
    digits = [
        int(character) for character in reversed(number) if character in string.digits
    ]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _match_email(text: str, at: int, after: int, floor: int) -> Candidate:
    start = _scan_backward(MAILBOX_CHARACTERS, text, at, floor)
    first_label_end = _scan_forward(DOMAIN_LABEL, text, after)
    end, num_labels = _scan_dotted_parts(DOMAIN_LABEL, text, first_label_end)
    return (
        (start, end, True)
        if start < at and first_label_end > after and num_labels
        else None
    )


def _match_ipv4_address(text: str, dot_pos: int, _: int, floor: int) -> Candidate:
    start, (end, num_parts) = _scan_backward(
        string.digits, text, dot_pos, floor
    ), _scan_dotted_parts(DIGITS, text, dot_pos, most=3)
    if start == dot_pos or num_parts < 3:
        return None
    return (
        start,
        end,
        all(
            int(octet.lstrip("0")[:4] or 0) <= 255
            for octet in text[start:end].split(".")
        ),
    )


def _match_ipv6_address(text: str, colon_pos: int, _: int, floor: int) -> Candidate:
    """Match an IPv6 address of at least three groups. Shorter matches are usually code, such as a slice or a scope."""
    start = _scan_backward(IPV6_CHARACTERS, text, colon_pos, floor)
    end = _scan_forward(IPV6, text, colon_pos)
    if text[max(start - 1, 0) : start].isalnum():
        # The first colon ends a label, as in "source:".
        start = colon_pos + 1
    address = text[start:end].rstrip(".")
    address_end = start + len(address)
    if (
        text[address_end : address_end + 1].isalnum()
        or sum(map(bool, address.split(":"))) < 3
    ):
        return start, end, False
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return start, end, False
    return start, address_end, True


def _match_street_address(
    text: str, space_pos: int, after: int, floor: int
) -> Candidate:
    """Match an address by scanning backward from the street suffix, over the street name, to a house number."""
    end = space_pos
    for num_name_words in range(MAX_STREET_NAME_WORDS + 1):
        start = _scan_backward(NAME_CHARACTERS, text, end, floor)
        if num_name_words and HOUSE_NUMBER.fullmatch(text, start, end):
            return None if text[after : after + 1].isalnum() else (start, after, True)
        if not (
            STREET_NAME.fullmatch(text, start, end) and text.endswith(" ", floor, start)
        ):
            break
        end = start - 1
    return None


def _scan_grouped_digits(text: str, start: int) -> int:
    """Return the end offset of the digits at ``start``, allowing single spaces or dashes between groups."""
    end = _scan_forward(DIGITS, text, start)
    while (
        end > start
        and text.startswith((" ", "-"), end)
        and (next_end := _scan_forward(DIGITS, text, end + 1)) > end + 1
    ):
        end = next_end
    return end


def _match_card(text: str, start: int, *_: int) -> Candidate:
    end = _scan_grouped_digits(text, start)
    return (
        start,
        end,
        end - start >= 14
        and 14 <= _count_digits(text[start:end]) <= 19
        and passes_luhn(text[start:end]),
    )


def _match_phone(text: str, plus_pos: int, after: int, _: int) -> Candidate:
    number = text[plus_pos : _scan_forward(PHONE_NUMBER, text, after)].rstrip(" ().-")
    return plus_pos, plus_pos + len(number), 10 <= _count_digits(number) <= 15


def _match_url(text: str, start: int, after: int, _: int) -> Candidate:
    """Match a URL, which counts as PII if it has a phone number, email address, login or identifying query parameter."""
    url_body = text[after : _scan_forward(URL, text, after)].rstrip(".,;:!?")
    param_names = {
        parameter.partition("=")[0].lower()
        for parameter in url_body.partition("?")[2].split("&")
    }
    is_phone_link = (
        text[start:after].lower() == "tel:" and 7 <= _count_digits(url_body) <= 15
    )
    return (
        start,
        after + len(url_body),
        is_phone_link
        or "@" in url_body.partition("/")[0]
        or bool(param_names & PII_QUERY_PARAMETERS),
    )


def _find_value_start(text: str, keyword_pos: int, after: int) -> int | None:
    """Return the start offset of the value after a keyword, or None if the keyword is part of a longer word."""
    start = _scan_forward(KEYWORD_SEPARATOR, text, after)
    return (
        start
        if start > after and not text[max(keyword_pos - 1, 0) : keyword_pos].isalnum()
        else None
    )


def _match_iban(text: str, keyword_pos: int, after: int, _: int) -> Candidate:
    """Match an IBAN by appending alphanumeric groups until the number passes the mod-97 check."""
    start = position = _find_value_start(text, keyword_pos, after)
    iban = ""
    while start is not None and position < (
        end := _scan_forward(LETTERS_AND_DIGITS, text, position)
    ):
        iban += text[position:end]
        if len(iban) > 34 or not (iban[:2].isalpha() and iban[2:4].isdigit()):
            break
        if (
            len(iban) >= 15
            and int(
                "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
            )
            % 97
            == 1
        ):
            return start, end, True
        position = end + text.startswith(" ", end)
    return None


def _match_account(text: str, keyword_pos: int, after: int, _: int) -> Candidate:
    if (start := _find_value_start(text, keyword_pos, after)) is None:
        return None
    end = _scan_grouped_digits(text, start)
    return (
        (start, end, 6 <= _count_digits(text[start:end]) <= 20) if end > start else None
    )


def _match_secret(text: str, keyword_pos: int, after: int, _: int) -> Candidate:
    """Match a credential: a value assigned with a colon or an equals sign that mixes digits with other characters."""
    start = _find_value_start(text, keyword_pos, after)
    if start is None or not {":", "="} & set(text[after:start]):
        return None
    value = text[start : _scan_forward(SECRET, text, start)].rstrip(".")
    return (
        start,
        start + len(value),
        len(value) >= 8 and 0 < _count_digits(value) < len(value),
    )


# Anchors and matcher for each PII type. Spans with the same start offset are sorted in this order.
PII_MATCHERS: dict[
    str, tuple[tuple[str, ...], Callable[[str, int, int, int], Candidate]]
] = {
    "email": (("@",), _match_email),
    "ip": (tuple(f".{digit}" for digit in string.digits), _match_ipv4_address),
    "card": (tuple(string.digits), _match_card),
    "phone": (tuple(f"+{digit}" for digit in string.digits), _match_phone),
    "url": (("http://", "https://", "ftp://", "ssh://", "mailto:", "tel:"), _match_url),
    "iban": (("iban",), _match_iban),
    "account": (ACCOUNT_KEYWORDS, _match_account),
    "secret": (SECRET_KEYWORDS, _match_secret),
    "ipv6": ((":",), _match_ipv6_address),
    "address": (tuple(f" {word}" for word in STREET_TYPES), _match_street_address),
}


class PiiScanner:
    def __init__(self):
        matchers_by_anchor = defaultdict(list)
        for kind_index, (anchors, matcher) in enumerate(PII_MATCHERS.values()):
            for variant in {
                to_case(anchor)
                for anchor in anchors
                for to_case in (str, str.upper, str.title, str.capitalize)
            }:
                matchers_by_anchor[variant].append((kind_index, matcher))
        self.automaton = ahocorasick.Automaton()
        for variant, matchers in matchers_by_anchor.items():
            self.automaton.add_word(variant, (len(variant), matchers))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for every valid match. Matches of the same kind are leftmost and don't overlap."""
        matches = []
        last_ends = [0] * len(PII_MATCHERS)
        kinds = list(PII_MATCHERS)
        for last_pos, (length, matchers) in self.automaton.iter(text):
            for kind_index, matcher in matchers:
                anchor_pos = last_pos + 1 - length
                if anchor_pos >= last_ends[kind_index] and (
                    candidate := matcher(
                        text, anchor_pos, last_pos + 1, last_ends[kind_index]
                    )
                ):
                    start, last_ends[kind_index], is_valid = candidate
                    if is_valid:
                        matches.append((start, kind_index, last_ends[kind_index]))
        return [
            (kinds[kind_index], start, end)
            for start, kind_index, end in sorted(matches)
        ]


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the PII found in ``text``, sorted by start offset and then kind.

    Offsets are in code points and the end is exclusive. Spans of different kinds may overlap. Null and empty texts
    have no spans. Each row is scanned independently, regardless of its id. Empty input returns an empty DataFrame.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [*map(PiiScanner().spans, texts.to_pylist())], pa.list_(SPAN_ARROW_TYPE)
        )

    return docs.withColumn("spans", map_text_batches(scan_batch, SPANS_SQL_TYPE))


def redact(docs: DataFrame) -> DataFrame:
    """Add ``spans`` as in ``detect_pii``, plus the ``redacted`` text. Overlapping spans become one tag, such as ``[EMAIL]``."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner()
        rows = [
            (spans := scanner.spans(text), _mask_spans(text, spans))
            for text in texts.to_pylist()
        ]
        return pa.array(
            rows,
            pa.struct(
                [("spans", pa.list_(SPAN_ARROW_TYPE)), ("redacted", pa.string())]
            ),
        )

    return with_struct_fields(
        docs,
        map_text_batches(
            redact_batch, f"struct<spans: {SPANS_SQL_TYPE}, redacted: string>"
        ),
    )
