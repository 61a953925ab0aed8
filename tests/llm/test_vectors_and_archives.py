"""Embedding links, components and web archives on small made-up tables."""

from __future__ import annotations

import gzip
import os

import numpy as np

from sensorcast.llm import embedding_duplicates, warc
from sensorcast.llm.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(100, 100), (None, 3), (7, 6), (300, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_links_match_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 20))
    near = centres[:, None] + random.normal(size=(30, 12, 20)) * np.linspace(0.05, 0.5, 12)[:, None]
    vectors = [*near.reshape(-1, 20).tolist(), near[0, 0].tolist(), near[0, 0].tolist(), None, [], [0.0] * 20, [float("nan")] * 20, [None, 1.0], [1.0, 2.0], [2.0, 4.0], [2.0, -1.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (None, vectors[0], "x")], "vec_id bigint, embedding array<double>, id string")
    found = {r.vec_id: r for r in embedding_duplicates.near_duplicate_embeddings(table).collect()}
    usable = [bool(v) and None not in v and bool(np.isfinite(v).all()) and any(v) for v in vectors]

    def linked(i, j):
        a, b = vectors[i], vectors[j]
        return i != j and usable[i] and usable[j] and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9

    links = [[j for j in range(len(vectors)) if linked(i, j)] for i in range(len(vectors))]
    component = list(range(len(vectors)))
    for _ in range(12):
        component = [min([component[i], *(component[j] for j in links[i])]) for i in range(len(vectors))]
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id) == (len(links[i]), component[i])
    assert found[None].n_links == 0 and found[None].kept


def test_archives_come_back_record_by_record(spark, tmp_path):
    # Made-up pages: a repeated long payload, a repeated short one, line breaks in a payload and a missing address.
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 20
    pages = [(5, "http://a/b c", long), (3, "http://b", long), (9, None, "short"), (4, "http://c", "short"), (7, "http://d", None), (8, "http://e", "y" * 3_000_000), (None, "http://f", "z")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    records = warc.write_archives(table, f"{tmp_path}/whole")
    indexes = warc.normalise_archives(records, f"{tmp_path}/whole", f"{tmp_path}/members")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/members", indexes).collect()}
    assert set(found) == {3, 4, 5, 7, 8, 9}
    assert found[5].record_type == "revisit" and found[5].refers_to == 3 and found[5].payload is None
    for page, _, html in pages:
        if page and page != 5:
            assert found[page].record_type == "response" and bytes(found[page].payload) == (html or "").encode()
    for name in os.listdir(f"{tmp_path}/members"):
        if name.endswith(".warc.gz"):
            with gzip.open(f"{tmp_path}/members/{name}") as file:
                assert file.read(8) == b"WARC/1.1"
    empty = warc.write_archives(table.limit(0), f"{tmp_path}/none")
    assert warc.normalise_archives(empty, f"{tmp_path}/none", f"{tmp_path}/none-members").count() == 0


def test_pages_described_from_their_archives(spark, sf001):
    found = warc.archived_pages(spark, sf001)
    pages = spark.read.parquet(f"{sf001}/pages.parquet").selectExpr("page_id", "octet_length(coalesce(html, '')) AS n", "sha2(coalesce(html, ''), 256) AS d")
    assert found.join(pages, "page_id").where("n = payload_bytes AND d = payload_digest").count() == pages.count() == found.count()
