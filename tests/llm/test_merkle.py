"""Hash trees and proofs against building every level in plain Python."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from pyspark.sql import functions as F

from emporium.llm.merkle import audit, build_manifest, grow, position, record_digest, siblings
from tests.conftest import data_dir


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _record(values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _levels(nodes):
    """All levels of a tree, leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _others(levels, place):
    """(node is the left one, digest) of the other node of each run, from the leaf up."""
    path = []
    for level in levels[:-1]:
        other = place ^ 1
        path.append((other < place, level[other] if other < len(level) else None))
        place //= 2
    return path


@pytest.mark.parametrize("leaves", [*range(1, 34), 64, 100])
def test_positions_in_the_log(leaves):
    digests = [str(i) for i in range(leaves)]
    height = (leaves - 1).bit_length()
    levels = _levels(digests)
    log = grow(digests, height)
    assert log[-1] == levels[-1][0] and len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        assert [log[position(level, i, leaves)] for i in range(len(nodes))] == nodes
    for leaf in range(leaves):
        assert [(s["left"], s["digest"]) for s in siblings(log, leaf, leaves, height)] == _others(levels, leaf)


def _expected(rows):
    """Columns of the verified documents by ``doc_id``, for rows (doc_id, source, lang, n_chars, text)."""
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0], _record(r))):
        trees[row[2]].append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    levels = {lang: _levels([_record(r) for r in trees[lang]]) for lang in order}
    top = _levels([levels[lang][-1][0] for lang in order])
    found = []
    for number, lang in enumerate(order):
        for place, row in enumerate(trees[lang]):
            others = _others(levels[lang], place) + _others(top, number)
            node = leaf = _record(row)
            if row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0:
                node = _record([*row[:3], row[3] + 1, row[4]])
            for left, digest in others:
                node = _hash(digest or "", node) if left else _hash(node, digest or "")
            root = top[-1][0]
            found.append((row[0], leaf, levels[lang][-1][0], root, _hash(*[d for _, d in others if d]), node, node == root))
    return sorted(found)


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_matches_plain_trees(spark, scratch, levels):
    """Few levels a builder give several tiers, for documents and for languages."""
    langs = ["en"] * 30 + [None, "", "é", "z", "a", "=b"] * 4
    rows = [(i, None if i % 5 == 0 else f"s{i % 3}", langs[i % len(langs)], None if i % 11 == 0 else i, [None, "", "text é\n", "long " * 9999][i % 4]) for i in range(150)]
    rows += [rows[7], rows[7], (8, "other", "en", 1, "again")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, tree string, place int")
    found = audit(_leaves(frame.repartition(5)), scratch, levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def _leaves(documents):
    """Records as listed, and every seventh, by a checksum of its id, with one more character now."""
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    now = record_digest([F.expr("n_chars + 1") if name == "n_chars" else F.col(name) for name in names])
    changed = F.expr("crc32(string(doc_id)) % 7 = 0 and n_chars is not null")
    return documents.select("lang", "doc_id", record_digest([F.col(name) for name in names]).alias("leaf"), F.when(changed, now).alias("leaf_now"))


def test_no_documents(spark, scratch):
    leaves = spark.createDataFrame([], "lang string, doc_id long, leaf string")
    assert build_manifest(leaves, scratch).count() == 0


def test_record_digest(spark):
    row = spark.createDataFrame([("é", 12, None)], "a string, b long, c string").select(record_digest([F.col(c) for c in "abc"])).first()
    assert row[0] == _hash("2:é2:12-")


def test_sample_matches_plain_trees(spark, scratch):
    documents = spark.read.parquet(f"{data_dir()}/sf0.01/documents.parquet")
    rows = documents.select("doc_id", "source", "lang", "n_chars", "text").collect()
    assert sorted(map(tuple, audit(_leaves(documents), scratch).collect())) == _expected(list(map(tuple, rows)))
