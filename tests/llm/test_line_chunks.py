import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
import xxhash

from stationcast.llm import jobs
from stationcast.llm.line_chunks import ChunkSettings, remove_repeated_chunks
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
    split_words,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_chunks(text: str) -> list[tuple[str, ...]]:
    lines = [line for line in text.split("\n") if split_words(line)]
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        to_signed_int64(current ^ (previous << 1 | previous >> 63))
        for previous, current in zip([0, *hashes], hashes)
    ]
    boundaries = [i for i in range(1, len(lines)) if rolling_hashes[i] % 3 == 0]
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def reference_cleaned_rows(rows: list[tuple], min_lines: int = 2) -> Counter:
    """Deduplicate lines sequentially. Chunk boundaries affect only the chunk count, not which lines are removed."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0] or 0,
            to_signed_int64(xxhash.xxh64_intdigest((row[1] or "").encode(), 42)),
        )

    seen_chunks = set()
    first_occurrences = {}
    results = {}
    for doc_index, (doc_id, text) in enumerate(
        sorted({row[:2] for row in rows}, key=sort_key)
    ):
        lines, removed_indices, num_duplicate_chunks = (
            (text or "").split("\n"),
            set(),
            0,
        )
        non_blank_lines = [line for line in lines if split_words(line)]
        for i in range(len(non_blank_lines) - min_lines + 1):
            window = tuple(non_blank_lines[i : i + min_lines])
            if first_occurrences.setdefault(window, (doc_index, i)) <= (
                doc_index,
                i - min_lines,
            ):
                removed_indices.update(range(i, i + min_lines))
        for chunk in reference_chunks(text or ""):
            num_duplicate_chunks += chunk in seen_chunks and len(chunk) >= min_lines
            seen_chunks.add(chunk)
        cumulative_non_blank = accumulate(bool(split_words(line)) for line in lines)
        retained_lines = [
            line
            for line, count in zip(lines, cumulative_non_blank)
            if max(count - 1, 0) not in removed_indices
        ]
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
            num_duplicate_chunks,
        )
    return Counter(results[row[:2]] for row in rows)


def test_job_matches_sequential_reference(spark, sample_tables, tmp_path):
    duplicates = [
        (None, generate_text(9008, 90)),
        (9100, "a\n\n"),
        (9101, "a\n\n"),
        (9102, (generate_text(1, 100) + "\n") * 5),
    ]
    rows = read_sample_rows(sample_tables) + edge_case_rows() + duplicates
    actual = jobs.deduplicated_lines(spark, write_documents(tmp_path, rows)).collect()
    assert Counter(map(tuple, actual)) == reference_cleaned_rows(rows)
    assert sum(row.n_removed_chunks for row in actual) > 50


def test_removes_shifted_duplicate_passage_and_keeps_single_lines(spark):
    passage = generate_text(1, 12 * 40)
    rows = [
        (
            i,
            f"Shared header\n{generate_text(10 + i, 12 * (i + 1))}\n{passage}\n{generate_text(20 + i, 30)}",
        )
        for i in range(6)
    ]
    actual = (
        remove_repeated_chunks(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert actual[0].text == rows[0][1]
    for (_, text), row in list(zip(rows, actual))[1:]:
        removed_lines = set(text.split("\n")) - set(row.text.split("\n"))
        assert (
            removed_lines <= set(passage.split("\n"))
            and len(removed_lines) == row.n_removed_lines == 40
        )


def test_removes_short_duplicate_passages_regardless_of_context(spark):
    rows, expected = [], []
    for seed in range(50):
        passage = generate_text(seed, 12 * (2 + seed % 5))
        for copy_index, (num_before, num_after) in enumerate(
            [(2, 2), (0, 3), (3, 0), (1, 1), (4, 5), (0, 0)]
        ):
            unique_lines = generate_text(
                1000 + len(rows), 12 * (num_before + num_after)
            ).splitlines()
            rows.append(
                (
                    len(rows),
                    "\n".join(
                        [
                            *unique_lines[:num_before],
                            passage,
                            *unique_lines[num_before:],
                        ]
                    ),
                )
            )
            expected.append("\n".join(unique_lines) if copy_index else rows[-1][1])
    actual = (
        remove_repeated_chunks(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == expected


def test_removes_duplicates_regardless_of_paragraph_spacing(spark):
    rows, expected = [], []
    for seed, (separator, padding) in enumerate(
        [("\n\n", ""), ("\n\n", "\n"), ("\n \t\n\r\n\n", "\n \n")]
    ):
        passage = generate_text(seed, 12 * 40)
        unique_line = generate_text(10 + seed, 12)
        text = padding + passage.replace("\n", separator) + padding
        rows += enumerate(
            [
                text,
                text,
                passage,
                f"{unique_line}\n\n{text.strip()}\n\n{unique_line}\n",
            ],
            len(rows),
        )
        expected += [text, "", "", f"{unique_line}\n\n{unique_line}\n"]
    actual = (
        remove_repeated_chunks(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == expected
    assert all(row.n_removed_lines == row.n_lines for row in actual if not row.text)


@pytest.mark.parametrize("least", [1, 3])
def test_overlapping_repeats_match_sequential_reference(spark, least):
    rng = random.Random(least)
    rows = [
        (i, "\n".join(rng.choices([*"aaabcde", "", " "], k=rng.randint(0, 15))))
        for i in range(150)
    ]
    actual = remove_repeated_chunks(
        create_documents_df(spark, rows), ChunkSettings(least_lines=least)
    )
    actual = actual.selectExpr(
        "doc_id", "text", "n_lines", "n_removed_lines", "size(removed_chunks)"
    ).collect()
    assert Counter(map(tuple, actual)) == reference_cleaned_rows(rows, least)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []
