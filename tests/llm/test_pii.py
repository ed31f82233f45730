"""PII detection and redaction tests. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from stationcast.llm import jobs
from stationcast.llm.pii import PiiScanner, detect_pii, redact
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card_number(match: str) -> bool:
    luhn_digits = "".join(
        str(digit * (1 + index % 2))
        for index, digit in enumerate(reversed(extract_digits(match)))
    )
    return (
        14 <= len(extract_digits(match)) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple]:
    if not re.search("[0-9@]", text):
        return []
    matches = [
        (kind, match)
        for kind, (pattern, _) in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if PATTERNS[kind][1](match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def test_scanner_matches_regex_reference_on_random_strings():
    fragments = [
        *"@@..--  +()a_é٣\n0",
        *"1 25 256 1.2 .3.4 b.c 4111 555-12 4111111111111111 +1 0000".split(),
    ]
    rng = random.Random(1)
    scanner = PiiScanner()
    counts_by_kind = Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        expected = reference_pii_spans(text)
        assert scanner.spans(text) == expected, text
        counts_by_kind.update(span[0] for span in expected)
    assert min(counts_by_kind[kind] for kind in PATTERNS) > 50


@pytest.mark.parametrize(
    "text, expected",
    [
        ("see https://ann:pw@host/x.", [("url", "https://ann:pw@host/x")]),
        (
            "(http://example.org/a?b=1&Email=x)",
            [("url", "http://example.org/a?b=1&Email=x")],
        ),
        (
            "mailto:a@example.org",
            [("url", "mailto:a@example.org"), ("email", "a@example.org")],
        ),
        ("call tel:555-0100 now", [("url", "tel:555-0100")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 THEN",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("Account number: 12-345678.", [("account", "12-345678")]),
        ('MY_TOKEN = "a1b2c3d4e5"!!', [("secret", "a1b2c3d4e5")]),
        (
            "from 2001:db8::7. source:2001:DB8:0:1::",
            [("ipv6", "2001:db8::7"), ("ipv6", "2001:DB8:0:1::")],
        ),
        (
            "at 12b Old Mill Street, or 7 W 5th AVE.",
            [("address", "12b Old Mill Street"), ("address", "7 W 5th AVE")],
        ),
        ("a[1::2] Face::add 12:30:45 00:1a:2b:3c:4d:5e 2001:db8::7zip", []),
        ("3 long Road trips, 12 Big Stones, Mill Lane and 123456 Mill Lane", []),
        ("https://example.org/a?page=2 IBAN GB83 WEST 1234 5698 7654 33", []),
        (
            "a token of thanks, password: forgotten, on account of 12 and subaccount 12345678",
            [],
        ),
    ],
)
def test_context_keywords_and_url_schemes_yield_only_validated_spans(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in PiiScanner().spans(text)
    ] == expected


def test_scans_repeated_anchors_in_linear_time():
    for anchor in (
        "9",
        "a@",
        "@",
        "+1",
        "token=",
        "iban ",
        "http://",
        "999.",
        "a:",
        ":",
        "A St ",
    ):
        assert PiiScanner().spans(anchor * 50_000) == []


def test_job_reports_base_pii_spans(spark, sample_tables, tmp_path):
    rows = (
        read_sample_rows(sample_tables)
        + edge_case_rows()
        + [(9100, "𝔘 1.2.3.4@a.b +4111111111111111")]
    )
    expected = Counter()
    for doc_id, text, *_ in rows:
        spans = reference_pii_spans(text or "")
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected[
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
            digest,
        ] += 1
    actual = jobs.personal_data(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(row[:6] for row in actual) == expected
    assert [row.spans for row in actual if row.doc_id == 9100] == [
        "email:2:13,ip:2:9,card:15:31"
    ]


def test_redaction_masks_overlapping_spans_once_and_preserves_clean_text(spark):
    rows = [
        (1, "é mailto:a@example.org or 10.0.0.1!"),
        (2, generate_text(2, 50)),
        (3, None),
    ]
    actual = redact(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    assert [row.redacted for row in actual] == ["é [URL] or [IP]!", rows[1][1], ""]
    assert detect_pii(create_documents_df(spark, [])).collect() == []
