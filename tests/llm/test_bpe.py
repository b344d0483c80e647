import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from adloom.llm import jobs
from adloom.llm.bpe import decode, encode_documents, read_ranks
from adloom.llm.word_cuts import SPLIT_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_random_text,
    get_vocabulary_path,
)
from tests.support import assert_same_rows, make_df, collect_tuples, write_table


def make_reference_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    ("name", "common_words"),
    [(jobs.RANK_FILE, 0), ("byte_bpe_multi_50k.tiktoken", 300)],
)
def test_token_ids_match_tiktoken(spark, name, common_words):
    rng = random.Random(0)
    ranks = read_ranks(get_vocabulary_path(name))
    alphabet = [
        *"aaeestll'' \n\t.!1=",
        " ",
        "é",
        "\u00a0",
        "\u2003",
        "\x1c",
        "я",
        "語",
        "🙂",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(400)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                generate_random_text(rng, 20_000),
                "a" * 100_000,
            ]
        ),
        (None, "no id"),
        (1, ""),
    ]
    encoded = collect_tuples(
        encode_documents(make_corpus(spark, rows), ranks, common_words)
    )
    encode = make_reference_encoder(ranks)
    expected = [(doc_id, tuple(encode(text or ""))) for doc_id, text in rows]
    assert_same_rows([(doc_id, tuple(ids)) for doc_id, ids in encoded], expected)


def test_job_returns_digests_of_token_ids_and_round_tripped_text(spark, tmp_path):
    encode = make_reference_encoder(jobs.load_default_ranks())

    def compute_digests(text: str) -> tuple:
        serialized_ids = " ".join(map(str, encode(text)))
        return len(encode(text)), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (serialized_ids, text)
        )

    data_dir = write_table(
        tmp_path, "documents", "doc_id bigint, text string", enumerate(EDGE_CASE_TEXTS)
    )
    expected = [
        (doc_id, *compute_digests(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(collect_tuples(jobs.encode_and_decode(spark, data_dir)), expected)


def test_decode_preserves_invalid_utf8_and_skips_unknown_ids(spark):
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        enumerate([[0, 2, 0], [1, 7, -1, None, 2], [], None]),
    ).orderBy("n")
    decoded_df = ids_df.select(decode(F.col("ids"), {b"\xc3": 0, b"ab": 2}))
    assert collect_tuples(decoded_df) == [(b"\xc3ab\xc3",), (b"ab",), (b"",), (None,)]


def test_encode_handles_empty_input_and_requires_rank_for_every_byte(spark):
    assert encode_documents(
        make_corpus(spark, []), {bytes([byte]): byte for byte in range(256)}
    ).isEmpty()
    with pytest.raises(ValueError, match="every single byte"):
        encode_documents(make_corpus(spark, []), {b"a": 0})
