import random

import pytest

import corpus_pipeline
from adloom import Warehouse
from adloom.sources.warehouse import MissingTableError
from tests.llm.corpora import make_corpus, generate_random_text
from tests.support import collect_tuples, write_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_inputs(spark, data_dir, rows, labels) -> list[str]:
    write_table(data_dir, "labels", "doc_id bigint, quality int", labels)
    return (
        Warehouse(spark, data_dir)
        .replace("documents", make_corpus(spark, rows, SCHEMA))
        .columns
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: generate_random_text(rng, 80) for doc_id in range(30)}
    # The uppercase texts are synthetic low-quality documents.
    low_quality = {
        doc_id: generate_random_text(rng, 80).upper().replace(" ", "!! ")
        for doc_id in range(30, 45)
    }
    footer = "\n".join(generate_random_text(rng, 9) for _ in range(3))
    long_text = generate_random_text(rng, 20_000)
    unique_text = generate_random_text(rng, 60)
    dedup_cases = {
        50: footer,
        51: f"{unique_text}\n{footer}",
        52: footer,
        53: long_text,
        54: f"{long_text} more",
        None: generate_random_text(rng, 70),
    }
    texts = clean | low_quality | dedup_cases | {60: None, 61: ""}
    rows = [
        (doc_id, text, None, "big" if doc_id in (53, 54) else None, None)
        for doc_id, text in texts.items()
    ]
    columns = write_inputs(
        spark,
        tmp_path,
        [*rows, rows[0]],
        [(n, int(n in clean)) for n in (*clean, *low_quality)],
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    tables = [
        Warehouse(spark, tmp_path / "out").read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.columns == columns for table in tables)
    filtered, line_deduped, doc_deduped, mixed = (
        [row for row in collect_tuples(table, "doc_id", "text") if row[1]]
        for table in tables
    )
    assert dict(filtered) == clean | dedup_cases and len(filtered) == 37
    assert dict(line_deduped) == {
        doc_id: text
        for doc_id, text in (dict(filtered) | {51: unique_text}).items()
        if doc_id != 52
    }
    assert dict(collect_tuples(tables[1], "doc_id", "n_chars"))[51] == len(unique_text)
    assert (
        dict(doc_deduped).keys() == dict(line_deduped).keys() - {54}
        and len(doc_deduped) == 34
    )
    assert all(mixed.count(row) == (1 if row[0] == 53 else 3) for row in doc_deduped)
    assert sorted(
        map(str, collect_tuples(encoded.filter("n_tokens > 0"), "doc_id"))
    ) == sorted(str(row[:1]) for row in mixed)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_resumes_from_persisted_stage_output(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, tmp_path / "out")
    argv = [
        "--data",
        str(tmp_path),
        "--out",
        warehouse.root,
        "--start-at",
        "bpe_encode",
    ]
    with pytest.raises(MissingTableError, match="mix_sources"):
        corpus_pipeline.main(argv)
    warehouse.replace(
        "mix_sources",
        make_corpus(spark, [(1, "Hello world", "en", "web", 11)] * 2, SCHEMA),
    )
    corpus_pipeline.main(argv)
    assert capsys.readouterr().out == "bpe_encode: 2 rows\n"
    assert (
        collect_tuples(warehouse.read("bpe_encode"), "doc_id", "ids")
        == [(1, [15496, 995])] * 2
    )
