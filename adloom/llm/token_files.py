"""Write a corpus as binary files of token ids in document order, and read documents back from them.

An export folder contains shards, whose names sort in document order, and a ``manifest`` table with each
shard's offset in the global token array. The manifest is written last and is the source of truth for which
files belong to the export. The shard layout is::

    header | token ids (little-endian, 2 or 4 bytes each) | document boundaries | document ids

Boundaries and document ids are Elias-Fano encoded and together take about two bytes per document,
compared with sixteen for two arrays of 64-bit integers.
"""

import codecs
import json
import os
import re
import struct
import uuid
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adloom.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    sizes_to_offsets,
    slice_text_batches,
)
from adloom.llm.documents import document_key
from adloom.llm.elias_fano import EliasFano, encode
from adloom.llm.expressions import text_or_empty
from adloom.llm.word_cuts import segment_texts
from adloom.operators.scans import with_preceding_aggregates
from adloom.runtime import materialize
from adloom.sources import files
from adloom.sources.warehouse import Warehouse

MANIFEST = "manifest"
_MAGIC = b"TOKEF001"
# Header fields: magic bytes, bytes per token id, first document id, and the byte sizes of the three sections.
_HEADER = "<8sQqQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_CACHED_BYTES = 8 << 20
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int = 0,
    shard_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the ids to ``folder`` in document order and return the manifest.

    The folder must not contain a completed export. It can be on a shared mount, HDFS, S3 or GCS. Shards roll
    over shortly after reaching ``shard_tokens`` tokens. Each is written to a temporary file and renamed when
    complete, so a retried task overwrites its own output. Special token strings in a text are encoded as
    ordinary text.

    Every row is written, including duplicates, and rows without an id come last. A null or empty text is
    encoded as just ``end_id``. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    warehouse = Warehouse(docs.sparkSession, folder)
    if warehouse.exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds token files")
    files.make_folder(spark, folder)
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), document_key(), text_or_empty().alias("text")
    )
    sort_keys = (F.col("doc_id").asc_nulls_last(), F.col("doc.digest"))
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("doc")
    )
    write_partition = partial(
        _write_shards, warehouse.root, tokenizer, end_id, shard_tokens
    )
    shards = materialize(
        sorted_texts.mapInArrow(
            write_partition,
            "task bigint, shard string, documents bigint, tokens bigint",
        )
    )
    with_offsets = with_preceding_aggregates(
        shards,
        [],
        F.floor(F.col("task") / 1024),
        ["shard"],
        {"start": (F.sum, F.col("tokens"))},
    )
    return warehouse.replace(MANIFEST, with_offsets.drop("task").fillna({"start": 0}))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers and includes the end-of-document token.
    """
    warehouse = Warehouse(spark, folder)
    manifest = warehouse.read(MANIFEST)
    shards = manifest.repartition(max(1, manifest.count()))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return shards.mapInArrow(partial(_read_shards, warehouse.root), schema)


class ShardReader:
    """Random-access shard reader. Keeps only the small index in memory and reads token ids on demand."""

    def __init__(self, file: pa.NativeFile):
        header = struct.unpack(_HEADER, file.read_at(_HEADER_BYTES, 0))
        (
            magic,
            self._width,
            self._first_id,
            token_bytes,
            boundary_bytes,
            doc_id_bytes,
        ) = header
        if (
            magic != _MAGIC
            or file.size()
            != _HEADER_BYTES + token_bytes + boundary_bytes + doc_id_bytes
        ):
            raise ValueError("Not a complete shard of token ids")
        self._file = file
        self.bounds = EliasFano(
            file.read_at(boundary_bytes, _HEADER_BYTES + token_bytes)
        )
        self._keys = EliasFano(
            file.read_at(doc_id_bytes, _HEADER_BYTES + token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def doc_id(self, index: int) -> int | None:
        """Return the id of the document at ``index`` in this shard, or None if it has no id."""
        return self._first_id + self._keys[index] if index < len(self._keys) else None

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the range ``[start, stop)`` of this shard."""
        data = self._file.read_at(
            (stop - start) * self._width, _HEADER_BYTES + start * self._width
        )
        return np.frombuffer(data, f"<u{self._width}")

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of the first document with the given ``doc_id``."""
        index = bisect_left(self._keys, doc_id - self._first_id)
        if self.doc_id(index) != doc_id:
            raise KeyError(doc_id)
        return self.tokens(self.bounds[index], self.bounds[index + 1])


class _CachingEncoder:
    """Tokenizer wrapper that caches ids per word for plain byte-level tokenizers and otherwise encodes whole texts."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._type_code = (
            "H" if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else "I"
        )
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        config = json.loads(definition)
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        self._has_independent_words = (
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
            <= pre_tokenizer.items()
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._has_independent_words:
            return self._lists([self._text_ids(text) for text in texts.to_pylist()])
        if self._known_bytes > _CACHED_BYTES:
            self._known, self._known_bytes = {}, 0
        segmented = segment_texts(texts)
        words = segmented.words.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, words))
        for index in [i for i, ids in enumerate(packed_ids) if ids is None]:
            word = words[index]
            packed_ids[index] = self._known[word] = self._word_ids(word)
            self._known_bytes += len(word)
        return segmented.spell_out(self._lists(packed_ids), segmented.bounds)

    def _text_ids(self, text: str) -> bytes:
        return array(
            self._type_code, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _word_ids(self, word: str) -> bytes:
        """Encode a word. Latin-letter words are a single match of the split pattern, so they skip pre-tokenization."""
        if not _LATIN_WORD.fullmatch(word):
            return self._text_ids(word)
        tokens = self._model.tokenize(
            codecs.charmap_decode(word.encode(), "strict", _BYTE_ALPHABET)[0]
        )
        return array(self._type_code, [token.id for token in tokens]).tobytes()

    def _lists(self, packed_ids: list[bytes]) -> pa.ListArray:
        token_ids = np.frombuffer(b"".join(packed_ids), self._type_code)
        return to_list_array(
            sizes_to_offsets(np.fromiter(map(len, packed_ids), np.int64))
            // token_ids.itemsize,
            token_ids,
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in folder:
        return fs.LocalFileSystem(), os.path.abspath(folder)
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_shards(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default because each Spark task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    (filesystem, root), partition_id = (
        _resolve_filesystem(folder),
        TaskContext.get().partitionId(),
    )
    for shard_index, documents in enumerate(
        _encode_shards(tokenizer, end_id, shard_tokens, batches)
    ):
        shard_name = f"shard-{partition_id:08d}-{shard_index:06d}.tok"
        temp_path = f"{root}/.{shard_name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            num_tokens = _write_shard(file, documents, end_id)
        filesystem.move(temp_path, f"{root}/{shard_name}")
        yield pa.record_batch(
            {
                "task": [partition_id],
                "shard": [shard_name],
                "documents": [len(documents)],
                "tokens": [num_tokens],
            }
        )


def _encode_shards(
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.Table]:
    buffered_batches, num_tokens = [], 0
    for batch in slice_text_batches(batches):
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = _CachingEncoder(
                tokenizer.value["definition"], end_id
            )
        token_ids = tokenizer.value["encoder"].encode(batch["text"])
        buffered_batches.append(
            pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})
        )
        num_tokens += len(token_ids.values) + len(token_ids)
        if num_tokens >= shard_tokens:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, num_tokens = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _write_shard(file: pa.NativeFile, documents: pa.Table, end_id: int) -> int:
    """Write encoded documents as one shard and return its token count."""
    encoded = documents["ids"].combine_chunks()
    doc_lengths = encoded.value_lengths().to_numpy()
    token_ids = np.insert(
        encoded.flatten().to_numpy(), sizes_to_offsets(doc_lengths)[1:], end_id
    )
    doc_ids = documents["doc_id"].drop_null().to_numpy()
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    encoded_bounds = encode(sizes_to_offsets(doc_lengths + 1))
    encoded_doc_ids = encode((doc_ids - first_doc_id).view(np.uint64))
    file.write(
        struct.pack(
            _HEADER,
            _MAGIC,
            token_ids.itemsize,
            first_doc_id,
            token_ids.nbytes,
            len(encoded_bounds),
            len(encoded_doc_ids),
        )
    )
    file.write(token_ids.astype(f"<u{token_ids.itemsize}", copy=False))
    file.write(encoded_bounds + encoded_doc_ids)
    return len(token_ids)


def _read_shards(
    folder: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(folder)
    for entry in (entry for batch in manifest for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{root}/{entry['shard']}") as file:
            shard = ShardReader(file)
            bounds = np.fromiter(shard.bounds, np.int64)
            batch_starts = np.flatnonzero(
                np.diff(4 * bounds[:-1] // SLICE_BYTES, prepend=-1)
            ).tolist()
            for start, stop in zip(batch_starts, [*batch_starts[1:], len(shard)]):
                offsets = bounds[start : stop + 1]
                token_ids = shard.tokens(offsets[0], offsets[-1]).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            map(shard.doc_id, range(start, stop)), pa.int64()
                        ),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [
                            doc_tokens.tobytes()
                            for doc_tokens in np.split(
                                token_ids, offsets[1:-1] - offsets[0]
                            )
                        ],
                    }
                )
