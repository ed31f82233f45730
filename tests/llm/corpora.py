"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column and variable names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "row key keys spans kept score words texts hash bytes rest doc leader topic n_lines distance parts".split()
SYLLABLES = "an be co dé er fi gu ha in jo ka lü me no or pa qui re st th".split()


def generate_text(seed: int, num_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, num_words, words_per_line)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, unusual whitespace, very long texts, a duplicate row and a duplicate id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "Ab cD É\x1c\x00 𝔘𝔫𝔦 字\r\n\r\nlast"),
        (9005, generate_text(9005, 30_000)),
        (9006, "x" * 70_000),
        (9007, "a b\n" * 20_000),
        (9008, generate_text(9008, 90)),
        (9008, generate_text(9008, 90)),
        (9009, generate_text(1_9009, 80)),
        (9009, generate_text(2_9009, 80)),
        (None, generate_text(9010, 70)),
        (None, None),
        (-(2**63), "one"),
    ]


def to_arrow_table(rows: list[tuple]) -> pa.Table:
    """Convert (doc_id, text[, lang[, source]]) tuples to an Arrow table with the documents schema."""
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def create_documents_df(spark, rows: list[tuple]):
    """Create a documents DataFrame with extra columns that collide with the operators' internal names."""
    return spark.createDataFrame(to_arrow_table(rows)).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_documents(data_dir, rows: list[tuple]) -> str:
    """Write the rows, plus the conflicting columns, as the ``documents`` table in ``data_dir``."""
    table = to_arrow_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def read_sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return list(zip(*table.to_pydict().values()))


def read_sample_labels(data_dir: str) -> dict[int, int]:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", "quality"])
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
