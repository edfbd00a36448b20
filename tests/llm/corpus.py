"""Small test corpora. All texts, names, numbers and keys in these tests are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

CORPUS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
SYLLABLES = {
    "xx": "ka ki ko mu na ri to".split(),
    "yy": "sch ung ber lich öl wä zf".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key score fingerprint count start length piece block terms draw found word text_hash origin leader".split()


def prose(seed, num_words=80, lang="xx"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Null, empty, blank, non-alphabetic, unusual Unicode and very long texts; a null ID, duplicate ID and duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "12 + 34"),
    (
        5,
        "Ünï\u00a0code  İß ΟΔΟΣ 日本語 😀\x00\x1c <|endoftext|> it's\u2003 \n\n e\u0301.",
    ),
    (6, prose(6, 120_000)),
    (None, prose(7)),
    (8, prose(8)),
    (8, prose(9)),
    (9, prose(10)),
    (9, prose(10)),
    (-5, "One"),
]


def documents(spark, rows, clashing=True):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) rows.

    If ``clashing`` is true, add extra columns to test for name collisions with the operators' internal columns.
    """
    table = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, row)) for row in rows], CORPUS_SCHEMA
    )
    extra_cols = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if clashing]
    return spark.createDataFrame(table).repartition(2).selectExpr("*", *extra_cols)


def stored_rows(data_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def words_of(text, lower=True):
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
