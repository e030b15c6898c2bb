"""A small test corpus focused on edge cases. All texts, insults and URLs are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mazorca.operators.columns import create_literal_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
INSULTS = ["grubbler", "snarfwit", "muckface", "dolthead"]

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\t\r\x0b\x0c",
        "one",
        "Two words",
        "two  WORDS ",
        " \n lead and trail \n",
    ),
    *(
        "a a a a a",
        "ab\nab\n\nab \n \n \nab",
        "#*$%&|<> !!",
        "\x00nul\x00 \x1c\x1f \x85\xa0 ends",
    ),
    *(
        "İSTANBUL Ärger ǅ ẞ",
        "漢字かな 😀👩‍👩‍👧 e\u0301\u2028\u3000x",
        "it's we'll 'S ''t don'T",
    ),
    *(
        "a<|endoftext|>b <|endoftext|><|endoftext|> <|endoftext",
        "1234567 3.14 ٣٤ ²",
        "a" * 5001,
    ),
    *(" " * 301 + "x", "=" * 999, "\n" * 77, "ab" * 700),
]
URLS = [
    *(
        None,
        "",
        "example.com/en/x",
        "://",
        "http://",
        "http://com",
        "http://com/",
        "http:///en/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/A",
        "https://a.www.example.com/en/?q#f",
        "http://example.com/en",
    ),
    *("http://example.com/en/", "http://notexample.com/en/", "http://example.com/EN/"),
    *(
        "http://a.net/es/x?y=/fr/",
        "http://a.net?/es/",
        "http://a.net#/es/",
        "http://anet/es/",
    ),
    *(
        "x://a.org/http://b.net/fr/",
        "http://u@a.net:80/fr/",
        "http://a.net./fr/",
        "ftp://.net/fr/",
    ),
    *(
        "http://ÄB.net/fr/é",
        "http://a.net/es/\nb",
        f"http://{'a.' * 3000}net/es/{'b' * 9000}",
    ),
]


def random_prose(random: Random, n_words: int) -> str:
    """Generate lines of random words with few repeats."""
    lengths = (random.randint(2, 7) for _ in range(n_words))
    words = ("".join(random.choices("aeioubdklmnrst", k=length)) for length in lengths)
    return "".join(
        word + random.choice([" "] * 9 + [".\n", ", "]) for word in words
    ).strip()


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all four tables with duplicate rows, shared passages, nulls and duplicate ids."""
    random = Random(seed)
    items = [random_prose(random, size) for size in (30, 10, 11, 9, 3, 2)] + [
        "Zyzzyva!",
        "",
        "?!",
        None,
    ]
    passage = random_prose(random, 70)
    long_text = random_prose(random, 30_000)
    clean = [
        random_prose(random, random.choice([49, 50, 51, 200, 400])) for _ in range(120)
    ]
    texts = [
        *clean,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        *clean[:9],
        long_text,
        f"{long_text} again",
    ]
    texts += [
        f"{random_prose(random, n)} {passage}\n{random_prose(random, 300 - n)}"
        for n in range(0, 301, 60)
    ]
    texts += [
        f"{passage} {passage}",
        passage.replace(" ", " \t "),
        passage.upper(),
        "la " * 500,
    ]
    texts += [
        f"{random_prose(random, 60)} {item.upper()}—{item}, {item}"
        for item in items[:7]
    ]
    texts += [
        " ".join(items[0].split()[start:end])
        for start, end in ((0, 9), (5, 15), (19, 30))
    ]
    toxic = [
        f"{random_prose(random, 80)} {' '.join(random.sample(INSULTS, 2))}"
        for _ in range(40)
    ]

    ids = random.sample(range(-100, 10_000), len(texts + toxic))
    labels = [
        (doc_id, None, int(index >= len(texts))) for index, doc_id in enumerate(ids)
    ]
    rows = list(zip(ids, texts + toxic, strict=True))
    rows += [
        (2**62, clean[9]),
        (-(2**62), clean[10]),
        (None, clean[11]),
        (None, random_prose(random, 60)),
    ]
    rows += [(ids[12], random_prose(random, 60)), (None, None)]
    documents = [
        (
            doc_id,
            text,
            random.choice(["en", "de", None]),
            random.choice(["web", "", None]),
            None,
        )
        for doc_id, text in rows
    ]
    return {
        "documents": documents + documents[13:16] * 2,
        "labels": labels
        + [labels[-1], (None, 1, 1), (20_000, 1, 1), (ids[0], None, None)],
        "benchmark": [
            *enumerate(items, start=7),
            (7, items[0]),
            (100, items[1]),
            (None, items[2]),
        ],
        "pages": [(page_id, url, None) for page_id, url in enumerate(URLS + URLS[-5:])],
    }


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the given tables as Parquet; any omitted corpus table is written empty."""
    arrow_types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [(c, arrow_types[dtype]) for c, dtype in map(str.split, ddl.split(","))]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=50)
    return str(folder)


def read_texts(folder: str, table: str = "documents") -> list[tuple]:
    """Read (id, text) pairs from a Parquet table."""
    columns = pq.read_table(f"{folder}/{table}.parquet").columns[:2]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def make_documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_literal_table(spark, enumerate(texts), "doc_id long, text string")


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Return the rows in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
