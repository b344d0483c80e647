"""The files, authors and notices in these tests are synthetic."""

import math
import random
import re
import textwrap
from collections import Counter

from adloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from adloom.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpora import make_corpus, generate_random_text
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "doc_id bigint, path string, text string"
APACHE_HEADER = """# Copyright 2020 A. Nonymous. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at

import os
"""
GPL_FILE = "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nMore"
MIT_FILE = "MIT License\n\nCopyright (c) 2020 A. Nonymous\n\n" + TEMPLATES[3][
    1
].replace(". ", ".\n\n")


def test_license_comes_from_header_or_nearest_license_file(spark):
    long_text = generate_random_text(random.Random(0), 50_000)
    files = {
        "repo/LICENSE": (MIT_FILE, "MIT", "license_file", "repo/LICENSE"),
        "repo/src/deep/a.py": ("print(1)", "MIT", "inherited", "repo/LICENSE"),
        "repo/src/license.py": (None, "MIT", "inherited", "repo/LICENSE"),
        "repo/src/b.py": (APACHE_HEADER, "Apache-2.0", "header", "repo/src/b.py"),
        "repo/gnu/COPYING": (GPL_FILE, "GPL-2.0", "license_file", None),
        "repo/gnu//lib/c.c": ("", "GPL-2.0", "inherited", "repo/gnu/COPYING"),
        "repo/gnuish/d.c": ("", "MIT", "inherited", "repo/LICENSE"),
        "repo/own/licence.txt": ("Ask us first.", "NOASSERTION", "license_file", None),
        "repo/own/e.c": ("int x;", "NOASSERTION", "inherited", "repo/own/licence.txt"),
        "end.txt": (
            f"{long_text}\nAll rights reserved.\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            None,
        ),
        "mine.txt": ("Text\nAll rights reserved.", ALL_RIGHTS_RESERVED, "header", None),
        "other/f.txt": (
            "She was released under the moon, without a driving license.",
            None,
            None,
            None,
        ),
    }
    rows = [(1, path, text) for path, (text, *_) in files.items()]
    expected = [
        (path, name, origin, name and (evidence or path))
        for path, (_, name, origin, evidence) in files.items()
    ]
    edge_case_rows = [
        rows[1],
        (None, None, "SPDX-License-Identifier: ISC"),
        (None, None, None),
    ]
    edge_case_expected = [
        expected[1],
        (None, "ISC", "header", None),
        (None, None, None, None),
    ]
    result = scan_licenses(make_corpus(spark, rows + edge_case_rows, SCHEMA))
    assert_same_rows(
        collect_tuples(result, "path", "license", "origin", "evidence"),
        expected + edge_case_expected,
    )


def test_multi_paragraph_header_is_scored_as_one_block(spark):
    cases = []
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        template = next(
            text for license_name, text in TEMPLATES if license_name == name
        )
        header = "\n\n".join(
            [
                "Copyright 2020 A. Nonymous\nAll rights reserved.",
                *re.split(r"(?<=[.:]) ", template),
            ]
        )
        code = "\n\n".join(f"int value{i};" for i in range(500))
        for comment_prefix in ("", "# ", " * "):
            commented = textwrap.indent(header, comment_prefix, lambda line: True)
            cases += [
                (f"{commented}\n\n{code}", name),
                (f"{code}\n\n{commented}".replace("\n", "\r\n"), name),
            ]
    result = scan_licenses(
        make_corpus(
            spark, [(n, f"{n}.c", text) for n, (text, _) in enumerate(cases)], SCHEMA
        )
    )
    expected = [(n, name, 1.0) for n, (_, name) in enumerate(cases)]
    assert_same_rows(
        collect_tuples(result, "doc_id", "license", "similarity"), expected
    )


def test_detects_notice_on_copyright_line(spark):
    notices = {
        "Copyright (c) 2020 Jane Doe. Released under the MIT License.": "MIT",
        "# Copyright (c) 2020 Jane Doe. Released under\n# the MIT License. Write to Jane for help.": "MIT",
        "// (c) 2020 Jane Doe; released under the MIT License\nvar answer = compute(first, second)": "MIT",
        "Copyright 2020 Acme Inc. All rights reserved.": ALL_RIGHTS_RESERVED,
        "Copyright 2020 Acme Inc. Released in the spring.": None,
    }
    result = scan_licenses(
        make_corpus(
            spark, [(n, f"{n}.c", text) for n, text in enumerate(notices)], SCHEMA
        )
    )
    assert_same_rows(
        collect_tuples(result, "doc_id", "license"), enumerate(notices.values())
    )


def test_sparse_join_with_pruning_matches_dense_cosine_similarity(spark):
    rng = random.Random(1)
    index = TemplateIndex(TEMPLATES)
    texts = [
        " ".join(word for word in text.split() if rng.random() < 0.8)
        for _, text in TEMPLATES[:-1] * 2
    ]

    def compute_dense_cosine(text: str) -> float:
        counts = Counter(re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower()))
        weights = {
            term: (1 + math.log(n)) * index.idf.get(term, index.unseen_idf)
            for term, n in counts.items()
        }
        dot_products = (
            sum(x * vector.get(term, 0) for term, x in weights.items())
            for vector in index.vectors
        )
        return round(max(dot_products) / (math.hypot(*weights.values()) or 1), 6)

    def compute_best_cosine(text: str) -> float | None:
        cosine = max(map(compute_dense_cosine, [text, *re.split(r"[.!?;] ", text)]))
        return cosine if cosine >= 0.8 else None

    result = scan_licenses(
        make_corpus(
            spark, [(n, f"{n}.txt", text) for n, text in enumerate(texts)], SCHEMA
        )
    )
    assert_same_rows(
        collect_tuples(result, "doc_id", "similarity"),
        enumerate(map(compute_best_cosine, texts)),
    )


def test_empty_input_returns_empty_result(spark):
    assert scan_licenses(make_corpus(spark, [], SCHEMA)).isEmpty()
