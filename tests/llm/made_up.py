"""Corpus tables for tests. All texts, names, addresses, numbers and keys in them are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {
        "vec_id": "int64",
        "embedding": pa.list_(pa.float32()),
        "label": "int32",
    },
}
NUM_FILES = 3

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMN_NAMES = """
    content copies count digest document end features fingerprint found group key kind lot owner point position rank
    root row score size spans start target words a.b c`d
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO",
    "\x00\x01 nul\x00inside \x1c\x1f\x85\xa0\u2003\u3000",
    "É İ ΟΔΟΣ. ß e\u0301 한국어 \u1112\u1161\u11ab 日本語。 😀👍🏽 \U0001d400",
    "it's they'LL 'twas !'s <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> 12,5% x1y",
    "ab " * 400,
    "z" * 3000,
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "http://example.org",
    "http://example.org?/es/",
    "HTTP://WWW.Example.ORG/es/",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org/en/12#/es/",
    "http://org/",
    "http://x.net/a.com/de/",
    "http://x.net/?to=http://a.com/de/",
    "://a.com/de/\nñ",
    "http://ÉCOLE.com/fr/",
    "http://best-casino.net/",
    "http://best-casino.com/fr/",
    "http://x.net/casino",
    "http://x.net/setup.exe?v=1",
    "http://x.net/setup.exe.html",
    "http://a.com/de/" + "x" * 20_000,
]


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ba be ti to mu ña lé or an is".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


def generate_junk_text(n_words: int, seed: int) -> str:
    words = generate_text(n_words, seed).split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:2] * (n_words // 2)),
    ][seed % 3]


def replace_every_nth_word(text: str, n: int) -> str:
    return " ".join(
        "changed" if index % n == n - 1 else word
        for index, word in enumerate(text.split(" "))
    )


def make_documents(texts: list[str | None], sources: tuple = ("web",)) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "source": sources[doc_id % len(sources)]}
        for doc_id, text in enumerate(texts)
    ]


def generate_vector_cluster(
    size: int, noise: float, seed: int, dimension: int = 32
) -> list[list[float]]:
    """Generate vectors by adding Gaussian noise to one random unit vector."""
    rng = np.random.default_rng(seed)
    centre = rng.standard_normal(dimension)
    return (
        centre / np.linalg.norm(centre)
        + noise * rng.standard_normal((size, dimension)) / dimension**0.5
    ).tolist()


def make_edge_case_tables() -> dict[str, list[dict]]:
    passage = generate_text(120, 1)
    long_text = generate_text(30_000, 2)
    benchmark_text = generate_text(25, 3)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        replace_every_nth_word(long_text, 4_000),
        *(
            f"{generate_text(seed, seed)} {passage} {generate_text(70, -seed)}"
            for seed in range(4, 40)
        ),
        *[generate_text(200, 40)] * 30,
        f"{generate_text(30, 41)} {benchmark_text.upper()} write to jo.77@mail.example.com or +1 (202) 555-0143 {generate_text(30, 42)}",
        f"{generate_text(60, 43)} 10.0.0.1 and 4111 1111 1111 1111 {generate_text(60, 44)}",
    ]
    clean_texts = [generate_text(80, seed) for seed in range(100, 190)]
    junk_texts = [generate_junk_text(80, seed) for seed in range(200, 260)]
    quality_labels = [1] * len(clean_texts) + [0] * len(junk_texts)
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 2.0],
        [2.0, 4.0],
    ] * 2
    vectors += [
        [1.0, 2.0, 0.0],
        [3e38, 3e38],
        [1e-44, 1e-44],
        *generate_vector_cluster(5, 0.05, 1),
        *generate_vector_cluster(60, 0.05, 2),
    ]
    return {
        "documents": make_documents(
            texts + clean_texts + junk_texts,
            ("web", "web", "Web", "", None, "é", "😀", "Ａ"),
        ),
        "labels": [
            {"doc_id": 0, "quality": None},
            {"doc_id": 10**6, "quality": 1},
            *(
                {"doc_id": doc_id, "quality": quality}
                for doc_id, quality in enumerate(quality_labels, len(texts))
            ),
        ],
        "benchmark": [
            {"item_id": item_id, "text": text}
            for item_id, text in enumerate(
                [
                    None,
                    "",
                    "?!",
                    benchmark_text,
                    benchmark_text,
                    benchmark_text[10:],
                    "one two",
                    "ab " * 12,
                ],
                start=7,
            )
        ],
        "pages": [
            {"page_id": page_id, "url": url}
            for page_id, url in enumerate(EDGE_CASE_URLS * 2)
        ],
        "embeddings": [
            {
                "vec_id": 10 * vector_index + label_index,
                "embedding": vector,
                "label": label,
            }
            for vector_index, vector in enumerate(vectors)
            for label_index, label in enumerate([0, 1, None])
        ],
    }


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def write_table(base_dir: Path, name: str, rows: list[dict]) -> str:
    path = base_dir / f"{name}.parquet"
    path.mkdir(parents=True)
    for file_index in range(NUM_FILES):
        pq.write_table(
            pa.Table.from_pylist(rows[file_index::NUM_FILES], pa.schema(SCHEMAS[name])),
            path / f"{file_index}.parquet",
        )
    return str(path)


def write_tables(base_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        write_table(base_dir, name, tables.get(name, []))
    return str(base_dir)
