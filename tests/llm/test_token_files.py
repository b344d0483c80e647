import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adloom.llm import jobs
from adloom.llm.elias_fano import EliasFano, encode
from adloom.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_random_text,
    get_vocabulary_path,
)
from tests.support import collect_tuples, write_table


def get_reference_token_ids(name: str, texts, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 20), max_size=600).map(sorted)
)
def test_elias_fano_round_trip(values):
    assert list(EliasFano(encode(np.array(values, np.uint64)))) == values


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    encoded = encode(values)
    assert list(EliasFano(encoded)) == values.tolist()
    assert 8 * len(encoded) / len(values) < 2.2 + math.log2(values[-1] / len(values))


@pytest.mark.parametrize(
    ("name", "end_id"), [(jobs.TOKENIZER_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_shards_store_reference_token_ids_in_document_order(
    spark, many_partitions, tmp_path, name, end_id
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ast' \n.1é\u00a0\u2003я ", k=rng.randint(1, 40)))
        for _ in range(600)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_random_text(rng, 50_000)]
    rows = [(-(2**63), "least"), *((7 * n, text) for n, text in enumerate(texts))]
    rows += [(2**63 - 1, "twice"), (2**63 - 1, "twice"), (None, "x")]
    output_dir = tmp_path / "token ids"
    manifest = write_token_files(
        make_corpus(spark, rng.sample(rows, len(rows))),
        str(output_dir),
        get_vocabulary_path(name),
        end_id,
    )
    stored_rows = collect_tuples(
        read_token_files(spark, str(output_dir)).orderBy("start")
    )
    expected = get_reference_token_ids(name, [text for _, text in rows], end_id)
    start = 0
    for actual, (doc_id, _), ids in zip(stored_rows, rows, expected, strict=True):
        assert actual == (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)

    shard_names = sorted(name for (name,) in collect_tuples(manifest, "shard"))
    assert len(shard_names) > 1 and shard_names == sorted(
        path.name for path in output_dir.glob("*.tok")
    )
    with pa.OSFile(str(output_dir / shard_names[0])) as file:
        assert ShardReader(file).document(21).tolist() == expected[4]
        with pytest.raises(KeyError):
            ShardReader(file).document(22)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader((output_dir / shard_names[0]).read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(
            make_corpus(spark, rows), str(output_dir), get_vocabulary_path(name)
        )


@pytest.mark.parametrize("texts", [[], ["Hello world", None]])
def test_job_reports_offsets_and_checksums(spark, tmp_path, texts):
    data_dir = write_table(
        tmp_path, "documents", "doc_id bigint, text string", enumerate(texts)
    )
    checksums = [
        zlib.crc32(np.array(ids, "<u4").tobytes())
        for ids in get_reference_token_ids(jobs.TOKENIZER_FILE, texts, 0)
    ]
    expected = [
        (*doc_span, checksum)
        for doc_span, checksum in zip([(0, 0, 3), (1, 3, 1)], checksums)
    ]
    assert sorted(collect_tuples(jobs.export_token_ids(spark, data_dir))) == expected
