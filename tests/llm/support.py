"""Synthetic text generators and a DuckDB helper for querying the corpus tables."""

import random
import re

import duckdb
import pyarrow as pa

TEXTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, label int"
CORPUS_TABLES = ("documents", "labels", "pages", "conversations", "embeddings")

SYLLABLES = "ka lo mi ren tas vu ne shi bor el um dra".split()
# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ["zorblat", "quexnik", "fyzzle", "grumpox"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no\u00a0break\u2003and\x1cother\x85spaces stay",
    "Ünïcödé 😀 漢字 e\u0301 \u0301 İΣ ΟΔΟΣ it's <|endoftext|> 123",
    "nul\x00 nul nul\x00\x00",
    "x" * 50_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_clean_text(rng: random.Random, words: int) -> str:
    """Generate text from random words of one to three syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def generate_noisy_text(rng: random.Random, words: int) -> str:
    """Generate low-quality text from random uppercase words with trailing symbols."""
    return " ".join(
        word.upper() + rng.choice("#$%") * 3
        for word in generate_clean_text(rng, words).split()
    )


def add_toxic_words(rng: random.Random, text: str) -> str:
    words = text.split()
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        words.insert(rng.randint(0, len(words)), toxic_word)
    return " ".join(words)


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``num_edits`` words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
