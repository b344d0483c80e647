"""Small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "spans",
    "start",
    "count",
    "fingerprint",
    "group",
    "weight",
    "input_0",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "It's they'RE we'll 'd ''s I'm",
    "two  spaces,   three\tand a tab \t x\n\n y \n",
    "no-break\u00a0space \u00a0 and\u2003em \u3000wide \u0085next \x1c\x1f unit \u200b zero",
    "Größe été naïve Ñandú Привет  мир 你好，世界 こんにちは 🙂🙂 e\u0301 \U0001e4d0x",
    "12345 3.14 ²½ x86_64 a1b2 ٣٤",
    "<|endoftext|> in a text\x00\x7f",
    "a" * 1001 + " " + "=" * 777 + " " * 300 + "ab" * 400,
    "\r\n\r\n  ",
)


def make_corpus(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows`` and append extra columns with conflicting names."""
    return make_df(spark, schema, rows).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words of one to four syllables each."""
    syllables = (
        "an",
        "ber",
        "ción",
        "de",
        "er",
        "ing",
        "ko",
        "la",
        "mi",
        "nor",
        "que",
        "st",
        "th",
        "ul",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def find_repeated_ngram_starts(
    sequences: Sequence[Sequence], ngram_size: int
) -> list[list[int]]:
    """For each sequence, return the start indices of n-grams already seen in it or in an earlier sequence."""
    seen, starts = set(), []
    for sequence in sequences:
        starts.append([])
        for start in range(len(sequence) - ngram_size + 1):
            ngram = tuple(sequence[start : start + ngram_size])
            if ngram in seen:
                starts[-1].append(start)
            seen.add(ngram)
    return starts


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
